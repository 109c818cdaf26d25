"""Personal data replaced by surrogates of the same kind, with column functions only.

Addresses, phone, card and account numbers, network addresses, secrets and titled names are
found by pattern. A keyed cipher turns each into a value of the same format: digits stay
digits, a leading zero a zero, vowels vowels, letters keep case and script, and a name keeps its title and last
letter, which carry the gender. The cipher is a permutation of all values of one format, so
distinct people stay distinct and one person stays one, in every document and without a
shared table. A check over the corpus finds surrogates that are someone's real data there;
these few values get other surrogates, which are free. Names are enciphered and checked word
by word, so a person keeps the same new name with and without a first name.

Whoever has the key can turn surrogates back into the real data. It is taken from the session
(``SECRET_SETTING``); without one, every run draws its own and forgets it.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SECRET_SETTING = "spark.riskloom.surrogates.key"

TITLES = "Mr|Mrs|Ms|Miss|Mister|Herr|Frau|Monsieur|Madame|Mme|Mlle|Señor|Señora|Señorita|Sr|Sra|Srta|Don|Doña|Господин|Госпожа"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_NAME = r"\p{Lu}[\p{L}'’-]+"
#: Phone numbers with a country code, then as they are written within a country.
_PHONES = [
    r"\+1[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}(?!\d)",
    r"(?:\+|00(?=[1-9]))(?=(?:[ .()/-]{0,3}\d){7})\d{1,3}(?: ?\(0\))?[ ./-]?\(?\d{1,5}\)?(?:[ ./-]?\d{2,4}){2,5}(?:-\d)?(?!\d)",
    r"(?<![\p{N}][.,:/-]|\p{L}-)(?:" + "|".join([
        r"(?:1[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]?\d{4}",  # (555) 010-1234
        r"0[1-9](?:(?: \d\d){4}|(?:\.\d\d){4}|(?:-\d\d){4}|\d{8,10})",  # 01 42 68 53 00
        r"\(?0[1-9]\d{1,4}\)?(?: ?[/-] ?| )(?=(?:[ -]?\d){5})(?:\d{5,9}|\d{2,4}(?:[ -]\d{2,4}){1,3})(?:-\d{1,4})?",  # 030 1234567
        r"[6-9](?:\d\d(?:[ -]\d\d){3}|\d\d(?:[ -]\d{3}){2}(?![.,]\d| \d{3}(?!\d))|\d \d{3} \d\d ?\d\d|\d{8})",  # 612 34 56 78
    ]) + r")(?![\p{L}\p{N}])",
]
PATTERNS = {
    "email": r"[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+){0,126}\.\p{L}{2,}",  # as many parts as an address can have
    "phone": "|".join(_PHONES),
    "network": rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)",
    "secret": r"(?=[0-9]*[a-fA-F])[0-9a-fA-F]{32,}(?![\p{L}\p{N}])",
    "account": r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])",
    "number": r"(?:\d{13,19}|\d{4} \d{4} \d{4} \d{1,7}|\d{4}-\d{4}-\d{4}-\d{1,7}|\d{3}-\d{2}-\d{4})(?!\d)",
    "name": rf"(?:{TITLES})\.? {_NAME}(?: {_NAME}){{0,2}}",
}
ENTITY = r"(?<![\p{L}\p{N}])(?:" + "|".join(PATTERNS.values()) + ")"
#: Texts without this hold no entity; it is much cheaper to look for.
HINT = rf"[0-9@]|(?<!\p{{L}})(?:{TITLES})\.? \p{{Lu}}"

#: Letters that may replace each other: same script, case and kind.
ALPHABETS = [
    "0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ", "áéíóú", "àèìòù", "âêîôû", "äöü", "ÁÉÍÓÚ", "ÀÈÌÒÙ", "ÂÊÎÔÛ", "ÄÖÜ",
    "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "АЕИОУЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ", "αεηιουω", "βγδζθκλμνξπρστφχψ", "ΑΕΗΙΟΥΩ", "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ",
]
#: Signs that stand for the first digits of a number while it is enciphered, so that 0 stays 0 there and no other digit becomes 0.
FIRST_DIGITS = "".join(map(chr, range(0xE000, 0xE00A)))
ALPHABETS.append(FIRST_DIGITS[1:])
BLOCK = 128
HEX_ALPHABETS = ["0123456789", "abcdef", "ABCDEF"]


def _shifted(units: Column, secret: str, move) -> Column:
    """Replace each unit by ``move(unit, shift)``; the shift depends on the key and all units before."""
    start = F.struct(F.array().cast("array<string>").alias("made"), F.sha2(F.concat(F.lit(f"{secret} "), F.size(units).cast("string")), 256).alias("seen"))

    def step(state: Column, unit: Column) -> Column:
        shift = F.conv(F.substring(state["seen"], 1, 15), 16, 10).cast("long")
        return F.struct(F.concat(state["made"], F.array(move(unit, shift))).alias("made"), F.sha2(F.concat(state["seen"], unit), 256).alias("seen"))

    return F.aggregate(units, start, step, lambda state: state["made"])


def _letter(alphabets: list[str]):
    """Move letters within their own alphabet; other signs stay."""
    letters = F.lit("".join(alphabets))
    # where each letter's alphabet starts, and its size, written as code points: far smaller in a plan than arrays
    starts = F.lit("".join(chr(sum(map(len, alphabets[:i])) + 1) * len(own) for i, own in enumerate(alphabets)))
    sizes = F.lit("".join(chr(len(own)) * len(own) for own in alphabets))

    def move(letter: Column, shift: Column) -> Column:
        at = F.instr(letters, letter)
        start, size = (F.ascii(F.substring(table, at, F.lit(1))) for table in (starts, sizes))
        moved = F.substring(letters, (start + F.pmod(at - start + F.pmod(shift, size), size)).cast("int"), F.lit(1))
        return F.when(at > 0, moved).otherwise(letter)

    return move


def _octet(octet: Column, shift: Column) -> Column:
    return F.pmod(octet.cast("long") + F.pmod(shift, F.lit(256)), F.lit(256)).cast("string")


def _cipher(text: Column, secret: str, alphabets: list[str] = ALPHABETS) -> Column:
    """A keyed permutation of the texts of one format. Every letter depends on all others among
    its ``BLOCK`` neighbours; longer texts are enciphered block by block."""

    def block(part: Column) -> Column:
        once = F.reverse(_shifted(F.split(part, "(?!^)(?!$)"), secret, _letter(alphabets)))
        return F.array_join(F.reverse(_shifted(once, f"{secret} back", _letter(alphabets))), "")

    return F.array_join(F.transform(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0)), block), "")


def _is_name(value: Column) -> Column:
    return ~value.rlike(rf"[\d@]|^(?:{PATTERNS['secret']})$")


def _title(value: Column) -> Column:
    return F.regexp_extract(value, rf"^(?:(?:{TITLES})\.? )?", 0)


def _units(value: Column) -> Column:
    """What gets a surrogate of its own: each word of a name, without its title, or else the whole value."""
    return F.when(_is_name(value), F.split(F.substring(value, F.length(_title(value)) + 1, F.length(value)), " ")).otherwise(F.array(value))


def surrogate(value: Column, secret: str) -> Column:
    """The replacement of one entity, or of one word of a name, of the kind that ``PATTERNS`` give it."""
    kind = lambda name: value.rlike(f"^(?:{PATTERNS[name]})$")
    octets = _shifted(F.split(value, r"\."), secret, _octet)
    # what stays in front and at the back: the country of a number, the last part of an address
    front = F.regexp_extract(value, r"^(?:\+\d{1,3}(?!\d)|[A-Z]{2}(?=\d))?", 0)
    back = F.regexp_extract(value, r"(?:(?<=@.{1,255})\.\p{L}+)?$", 0)
    body = F.substring(value, F.length(front) + 1, F.length(value) - F.length(front) - F.length(back))
    first = F.regexp_extract(body, r"^[ ./(-]*\d{0,2}", 0)
    body = F.concat(F.translate(first, "0123456789", FIRST_DIGITS), F.substring(body, F.length(first) + 1, F.length(body)))
    return (
        F.when(kind("network"), F.array_join(F.reverse(_shifted(F.reverse(octets), f"{secret} back", _octet)), "."))
        .when(kind("secret"), _cipher(value, secret, HEX_ALPHABETS))
        .when(value.rlike(r"[\d@]"), F.concat(front, F.translate(_cipher(body, secret), FIRST_DIGITS, "0123456789"), back))
        .otherwise(F.concat(_cipher(F.substring(value, F.lit(1), F.length(value) - 1), secret), F.right(value, F.lit(1))))
    )


def with_entities(docs: DataFrame, text: str) -> DataFrame:
    """Add ``_pattern``, what to look for in each text, and ``_found``, all matches in order.

    A name found with its title is looked for without it, too.
    """
    hinted = F.coalesce(F.col(text).rlike(HINT), F.lit(False))
    titled = F.regexp_extract_all(text, F.lit(rf"(?<!\p{{L}})(?:{TITLES})\.? ({_NAME}(?: {_NAME}){{0,2}})"), F.lit(1))
    alone = F.array_join(F.array_sort(F.array_distinct(F.flatten(F.transform(titled, lambda n: F.split(n, " "))))), "|")
    named = F.when(hinted & F.col(text).rlike(rf"(?:{TITLES})\.? \p{{Lu}}"), alone).otherwise("")
    pattern = F.when(named != "", F.concat(F.lit(ENTITY + r"|(?<![\p{L}\p{N}])(?:"), named, F.lit(r")(?![\p{L}\p{N}])"))).otherwise(ENTITY)
    docs = docs.withColumn("_pattern", F.when(hinted, pattern))
    return docs.withColumn("_found", F.when(F.col("_pattern").isNotNull(), F.regexp_extract_all(text, F.col("_pattern"), F.lit(0))))


def taken_surrogates(found: DataFrame, secret: str) -> DataFrame:
    """Entities and names (``value``) whose surrogate is another real one, with one (``instead``) that is free.

    Each try enciphers the values still waiting with another key, and keeps what is neither real nor
    given away. After every eight tries values grow by a letter, as their format may have none free.
    """
    real = found.select(F.explode("_found").alias("value")).distinct().select(F.explode(_units(F.col("value"))).alias("value")).distinct()
    real = real.select("value", surrogate(F.col("value"), secret).alias("instead")).checkpoint()
    waiting = real.join(real.select(F.col("value").alias("instead")), "instead", "left_semi").checkpoint()
    moved, tries = waiting.limit(0), 0
    while not waiting.isEmpty():
        tries += 1
        longer = F.concat("value", F.repeat(F.right("value", F.lit(1)), F.lit(tries // 8)))
        tried = waiting.select("value", surrogate(longer, f"{secret} {tries}").alias("instead"))
        used = real.select(F.explode(F.array("value", "instead")).alias("instead")).unionByName(moved.select("instead"))
        free = tried.join(used, "instead", "left_anti").select("value", "instead")
        moved = moved.select("value", "instead").unionByName(free).checkpoint()
        waiting = waiting.join(moved.select("value"), "value", "left_anti").checkpoint()
    return moved


def replace_personal_data(docs: DataFrame, secret: str, text: str = "text") -> DataFrame:
    """The documents with every entity in ``text`` replaced, and how many were (``n_replaced``).

    All other text and all other columns stay, null and empty texts too. The same ``secret``
    gives the same surrogates in every run over the same corpus. An ``n_replaced`` column of
    ``docs`` is overwritten; columns that begin with an underscore must not clash with those
    named in this module.
    """
    columns = [c for c in docs.columns if c != "n_replaced"]
    found = with_entities(docs.select(*[F.col(f"`{c}`") for c in columns]), text)
    taken = taken_surrogates(found.filter(F.size("_found") > 0), secret)

    def made_with(one) -> Column:
        """All surrogates, with ``one`` for each entity or word of a name."""
        return F.transform("_found", lambda v: F.concat(F.when(_is_name(v), _title(v)).otherwise(""), F.array_join(F.transform(_units(v), one), " ")))

    made = made_with(lambda v: surrogate(v, secret))
    if not taken.isEmpty():
        # only entity lists that hold such a value are looked up again, by their hash; other texts are spread over all tasks
        lists = found.filter(F.size("_found") > 0).select("_found", F.xxhash64("_found").alias("_list")).distinct()
        changes = (
            lists.select("_list", F.explode("_found").alias("value")).select("_list", F.explode(_units(F.col("value"))).alias("value")).distinct().join(taken, "value")
            .groupBy("_list").agg(F.map_from_entries(F.collect_list(F.struct("value", "instead"))).alias("_instead"))
        )
        spread = F.when(F.size("_found") > 0, F.xxhash64("_found")).otherwise(F.xxhash64(*[F.col(f"`{c}`") for c in columns]))
        found = found.withColumn("_list", spread).join(changes, "_list", "left")
        made = made_with(lambda v: F.coalesce(F.try_element_at("_instead", v), surrogate(v, secret)))
    between = F.split(F.col(text), F.col("_pattern"), -1)
    woven = F.array_join(F.flatten(F.transform(F.arrays_zip(between.alias("kept"), made.alias("new")), lambda p: F.array(p["kept"], F.coalesce(p["new"], F.lit(""))))), "")
    count = F.coalesce(F.size("_found"), F.lit(0))
    replaced = F.when(F.col("_found").isNotNull() & (F.size("_found") > 0), woven).otherwise(F.col(text))
    return found.select(*[replaced.alias(c) if c == text else F.col(f"`{c}`") for c in columns], F.greatest(count, F.lit(0)).alias("n_replaced"))


def session_secret(spark: SparkSession) -> str:
    """The key that the session names, or a new one."""
    return spark.conf.get(SECRET_SETTING, None) or secrets.token_hex(32)


def documents_without_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """The corpus with surrogates in place of personal data and secrets."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return replace_personal_data(docs, session_secret(spark))
