"""Replace personal data by keyed surrogates of the same kind and form.

Found are e-mail addresses, telephone, card, account and social security
numbers, IP addresses, secret keys, and names of people: a given name from the
lists below followed by a family name, or a title followed by one. A surrogate
depends on the key and the value alone, so that a person or an address stays
the same one throughout the corpus:

- letters and digits are replaced by others of their kind, and everything else
  stands, so the format stays; numbers of cards still pass their check sum, and
  parts of IP addresses stay below 256;
- a given name becomes another one of the same gender and script, and never the
  same as for a different name;
- a family name becomes one of the same script and ending, whether it follows a
  given name or a title.

Surrogates are checked over the whole corpus. Where two values share one, or one
is somebody's real value, all but the first value get another until none is left.

Everything is DataFrame expressions. Finding and checking shuffles only the
values; texts are shuffled once, to meet their replacements.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import free_name, row_key, stage, text_digest

# Given names that are recognised, and the surrogates for them, by script and gender.
GIVEN_NAMES = {
    "latin_female": (
        "Agnes Aisha Alice Amanda Amelia Amy Ana Andrea Angela Anna Anne Ashley Barbara Beatriz Brigitte Camille "
        "Carla Carmen Carol Caroline Catherine Charlotte Christine Claire Clara Deborah Elena Elizabeth Emily Emma "
        "Fatima Frances Hannah Heike Helen Ingrid Isabel Jane Jennifer Jessica Julia Karen Katharina Laura Linda "
        "Lisa Lucia Margaret Maria Marie Martha Mary Megan Michelle Monika Nathalie Nina Olivia Patricia Paula "
        "Petra Priya Rachel Rebecca Rosa Sabine Sandra Sarah Sophie Susan Ursula"
    ),
    "latin_male": (
        "Adam Ahmed Alejandro Alexander Andreas Andrew Anthony Antonio Benjamin Brian Carlos Charles Christopher "
        "Daniel David Edward Emil Eric Felix Fernando François George Hans Henry Hugo Jacques James Javier Jean "
        "Johannes John Jorge Joseph José Juan Jürgen Karl Kevin Klaus Louis Luis Manuel Mark Martin Matthew "
        "Michael Miguel Mohammed Nicolas Omar Patrick Paul Pedro Peter Philippe Pierre Rahul Richard Robert Ryan "
        "Simon Stefan Stephen Steven Thomas Timothy Ulrich William Wolfgang"
    ),
    "cyrillic_female": (
        "Александра Алина Анастасия Анна Валентина Вера Виктория Галина Дарья Екатерина Елена Ирина Ксения Лариса "
        "Людмила Марина Мария Надежда Наталья Нина Оксана Ольга Полина Светлана София Татьяна Юлия"
    ),
    "cyrillic_male": (
        "Александр Алексей Андрей Антон Артём Борис Василий Виктор Владимир Григорий Денис Дмитрий Евгений Иван "
        "Игорь Кирилл Константин Максим Михаил Никита Николай Олег Павел Роман Сергей Степан Юрий"
    ),
}
TITLES = "Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Madame|Monsieur|Mme|Señor|Señora|Sr|Sra|Господин|Госпожа"
# Syllables of new family names.
SYLLABLES = {
    "latin": "bar bel cor dan del fen gar hol ker lan mar nor pel ros ten wil".split(),
    "cyrillic": "бар вел гор дан зел кор лаз мал нов пол рад сол тар фед чер яр".split(),
}

_ANY_GIVEN = "|".join(n for names in GIVEN_NAMES.values() for n in names.split())
_FAMILY = r"\p{Lu}\p{Ll}+(?:-\p{Lu}\p{Ll}+)?"
# Telephone numbers have a country code, an area code in brackets or a national form;
# dates and numbers in groups of thousands have none of these.
PHONES = [
    r"\+(?=(?:[ ().-]{0,2}\d){8})\d{1,3}[ .-]?(?:\(\d{1,5}\)[ .-]?)?\d{1,8}(?:[ .-]\d{2,8}){0,5}",
    r"\+\d{8,15}",
    # A year in brackets is no area code.
    r"(?:[178][ .-]?)?\((?!(?:19|20)\d\d\))(?=\d{2,5}\)(?:[ .-]?\d){5})\d{2,5}\)[ .-]?\d{2,8}(?:[ .-]\d{2,8}){0,4}",
    # North America; Spain and Poland; Russia.
    r"(?:1[ .-])?\d{3}[ .-]\d{3}[ .-]\d{4}",
    r"\d{3}-\d{3}-\d{3}",
    r"8[ -]\d{3}[ -]\d{3}[ -]\d{2}[ -]\d{2}",
    # Countries that dial 0 before the area code.
    r"(?!\d\d[.-]\d\d[.-]\d{4}(?!\d))(?=(?:[ ./-]?\d){9})0\d{1,5}(?:[ .-]|/(?=\d{5}))\d{2,8}(?:[ .-]\d{2,8}){0,4}",
    # Denmark and Norway.
    r"(?<!\d[ .-])\d\d(?: \d\d){3}(?![ .-]?\d)",
]
# Kinds of values in the order in which they are tried, each as a Java regular expression.
KINDS = {
    "email": r"(?<![\w.+-])[\w.+-]++@[A-Za-z0-9-]++\.[A-Za-z0-9.-]*[A-Za-z0-9]",
    "secret": r"\b(?:[0-9a-f]{32,}|[0-9A-F]{32,}|(?:sk|pk|ghp|gho|xoxb|AKIA)[-_]?[A-Za-z0-9]{16,})\b",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)",
    "card": r"(?<![\d.-])\d{4}([ -]?)\d{4}\1\d{4}\1\d{1,7}(?![\d-])",
    "account": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "phone": rf"(?<![\w.+-])(?:{'|'.join(PHONES)})(?![\w-])",
    "given": rf"(?=\p{{Lu}})(?<!\p{{L}})(?:{_ANY_GIVEN})(?= {_FAMILY})",
    "family": rf"(?=\p{{Lu}})(?<=(?<!\p{{L}})(?:(?:{TITLES})\.?|{_ANY_GIVEN}) ){_FAMILY}",
}
# The card pattern has a group of its own, numbered first in the whole.
VALUE = "|".join(KINDS.values())


def kind_of(value: Column) -> Column:
    """Kind of a value that ``VALUE`` has matched, from its own form."""
    given = F.array(*[F.lit(n) for names in GIVEN_NAMES.values() for n in names.split()])
    chosen = F.when(F.array_contains(given, value), F.lit("given"))
    for kind in ("email", "secret", "ip", "card", "account", "ssn"):
        chosen = chosen.when(value.rlike(f"^(?:{KINDS[kind]})$"), F.lit(kind))
    return chosen.when(value.rlike(r"^\p{Lu}\p{Ll}"), F.lit("family")).otherwise("phone")


def _noise(stream: Column, at: Column, size: int) -> Column:
    """A number below ``size`` from the value's own stream of hexadecimal digits."""
    return (F.conv(F.substr(stream, F.pmod(at, F.lit(64)) * 4 + 1, F.lit(4)), 16, 10).cast("int") % size).cast("int")


def _same_form(value: Column, stream: Column, letters: int = 26) -> Column:
    """Each digit and ASCII letter replaced by another of its kind."""

    def other(char: Column, at: Column) -> Column:
        noise = _noise(stream, at, 9) + 1
        code = F.ascii(char)
        shifted = [
            F.when(code.between(first, first + size - 1), F.char(F.lit(first) + (code - first + step) % size))
            for first, size, step in ((48, 10, noise), (97, letters, _noise(stream, at, letters - 1) + 1), (65, letters, _noise(stream, at, letters - 1) + 1))
        ]
        return F.coalesce(*shifted, char)

    return F.array_join(F.transform(F.split(value, ""), other), "")


def _with_check_digit(number: Column) -> Column:
    """Set the last digit so that the card number passes the Luhn check."""
    digits = F.reverse(F.split(F.regexp_replace(number, r"\D", ""), ""))

    def weigh(char: Column, at: Column) -> Column:
        twice = char.cast("int") * 2
        return F.when(at == 0, F.lit(0)).when(at % 2 == 1, twice - F.when(twice > 9, 9).otherwise(0)).otherwise(char.cast("int"))

    total = F.aggregate(F.transform(digits, weigh), F.lit(0), lambda a, b: a + b)
    return F.concat(F.substr(number, F.lit(1), F.char_length(number) - 1), ((10 - total % 10) % 10).cast("string"))


def _given_name(value: Column, key: str) -> Column:
    """The next name in a keyed order of the names of one script and gender."""
    chosen = F.lit(None).cast("string")
    for names in GIVEN_NAMES.values():
        listed = F.array(*map(F.lit, names.split()))
        ordered = F.transform(F.array_sort(F.transform(listed, lambda n: F.struct(F.sha2(F.concat(F.lit(key), n), 256), n.alias("name")))), lambda s: s["name"])
        after = F.element_at(ordered, (F.array_position(ordered, value) % F.size(ordered) + 1).cast("int"))
        chosen = F.when(F.array_contains(listed, value), after).otherwise(chosen)
    return chosen


def _family_name(value: Column, stream: Column, attempt: Column) -> Column:
    """Three syllables, more after collisions; Russian endings keep their gender."""

    def syllables(script: str) -> Column:
        listed = F.array(*map(F.lit, SYLLABLES[script]))
        return F.initcap(F.array_join(F.transform(F.sequence(F.lit(0), attempt + 2), lambda i: F.element_at(listed, _noise(stream, i, len(SYLLABLES[script])) + 1)), ""))

    cyrillic = F.concat(syllables("cyrillic"), F.when(value.rlike("а$"), "ова").otherwise("ов"))
    return F.when(value.rlike(r"^\p{IsCyrillic}"), cyrillic).otherwise(syllables("latin"))


def surrogate(kind: Column, value: Column, key: str, attempt: Column) -> Column:
    """The value's surrogate; ``attempt`` counts how often it has met another's."""
    seed = F.concat_ws("|", F.lit(key), kind, F.lower(value), attempt.cast("string"))
    digits = F.concat(F.sha2(seed, 512), F.sha2(F.concat(seed, F.lit("+")), 512))
    # A country code and the last part of a domain tell what kind of value it is, and stay.
    code = F.regexp_extract(value, r"^\+\d{1,3}(?=[ .(-])", 0)
    ending = F.regexp_extract(value, r"\.[A-Za-z0-9-]+$", 0)

    def replaced(stream: Column) -> Column:
        address = _same_form(F.substr(value, F.lit(1), F.char_length(value) - F.char_length(ending)), stream)
        octets = F.transform(F.split(value, r"\."), lambda o, i: (_noise(stream, i, 254) + 1).cast("string"))
        return (
            F.when(kind == "given", _given_name(value, key))
            .when(kind == "family", _family_name(value, stream, attempt))
            .when(kind == "ip", F.array_join(octets, "."))
            .when(kind == "card", _with_check_digit(_same_form(value, stream)))
            .when(kind == "secret", _same_form(value, stream, letters=6))
            .when(kind == "email", F.concat(address, ending))
            .otherwise(F.concat(code, _same_form(F.substr(value, F.char_length(code) + 1), stream)))
        )

    # Bound to a variable, the stream is made once for each value and not again for each of its characters.
    return F.transform(F.array(digits), replaced)[0]


def distinct_surrogates(values: DataFrame, key: str) -> DataFrame:
    """``(value, surrogate)`` for distinct values; no two share one, and none is a real value."""
    attempts = values.select("value", kind_of(F.col("value")).alias("kind"), F.lit(0).alias("attempt"))
    while True:
        given = stage(attempts.withColumn("surrogate", surrogate(F.col("kind"), F.col("value"), key, F.col("attempt"))), "surrogates")
        checked = given.where("kind <> 'given'")
        firsts = checked.groupBy("surrogate").agg(F.min(F.struct("attempt", "value"))["value"].alias("owner"), F.count(F.lit(1)).alias("n"))
        shared = checked.join(firsts.where("n > 1"), "surrogate").where("value <> owner").select("value")
        real = checked.join(checked.select(F.col("value").alias("surrogate")), "surrogate", "left_semi").select("value")
        again = stage(shared.unionByName(real).distinct().withColumn("meets", F.lit(1)), "collisions")
        if again.isEmpty():
            return given.select("value", "surrogate")
        attempts = given.join(again, "value", "left").select("value", "kind", (F.col("attempt") + F.coalesce("meets", F.lit(0))).alias("attempt"))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` (``doc_id``, ``text`` and others) with surrogates in ``text``, and their number as ``replaced``.

    A null text stays null, and an empty table gives an empty one. Row keys are
    made from id and text, so repeated rows get the same text. A column of
    ``docs`` named ``replaced`` gives way to the number.
    """
    row, new = free_name(docs, "row_key"), free_name(docs, "surrogates")
    keyed = docs.withColumn(row, row_key(F.col("doc_id"), text_digest(F.col("text"))))
    found = stage(
        keyed.select(row, F.regexp_extract_all("text", F.lit(VALUE), F.lit(0)).alias("found")).where(F.size("found") > 0).dropDuplicates([row]),
        "personal-data",
    )
    placed = found.select(row, F.posexplode("found").alias("at", "value"))
    names = distinct_surrogates(placed.select("value").distinct(), key)
    replaced = placed.join(names, "value").groupBy(row).agg(F.array_sort(F.collect_list(F.struct("at", "surrogate"))).alias(new))
    between = F.split("text", VALUE, -1)
    # One gap more than there are values: the last stands alone.
    woven = F.zip_with(between, F.col(new), lambda gap, value: F.concat(gap, F.coalesce(value["surrogate"], F.lit(""))))
    text = F.when(F.col(new).isNull(), F.col("text")).otherwise(F.array_join(woven, ""))
    count = F.coalesce(F.size(new), F.lit(0))
    # Replacements grow with the texts, so they are never broadcast, however few there are.
    joined = keyed.join(stage(replaced, "replacements").hint("merge"), row, "left")
    others = [text.alias(c) if c == "text" else F.col(c) for c in docs.columns if c != "replaced"]
    return joined.select(*others, F.greatest(count, F.lit(0)).alias("replaced"))
