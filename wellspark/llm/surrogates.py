"""Personal data replaced by surrogates of the same kind, in DataFrame operations only.

E-mail addresses, phone numbers, card numbers, IP addresses and names behind a title get a surrogate that depends on
a secret key.  It keeps the form: digits stay digits, cards keep a valid check digit, names keep their alphabet and
the gender of their title.  The same value has the same surrogate in every document, and two values never share one:
surrogates are drawn for the distinct values of the whole corpus, and a value whose surrogate is taken, or is itself
a real value, draws again.

Given names and surnames have surrogates of their own, whatever the title is spelled like, and other mentions of them
in the same document are replaced too.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspark.llm.storage import free_name, written

MALE = r"(?:Mr|Herr|Monsieur|Señor|Sr|Господин)"
FEMALE = r"(?:Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Госпожа)"
#: A given name or surname; double names are two of them.
PART = r"\p{Lu}(?:['’]\p{Lu})?\p{L}+"
INITIAL = r"(?<!\p{L})\p{Lu}\."
#: Kinds in the order in which they are tried at a place in the text.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "ip": r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9]|\.[0-9])",
    "card": r"(?<![0-9])[0-9]{4}(?:[ -]?[0-9]{4}){3}(?![0-9])",
    "phone": r"(?<![0-9A-Za-z])(?:\+[0-9]{1,3}[ -]?(?:\([0-9]{2,4}\)|[0-9]{2,4})(?:[ .-]?[0-9]{2,4}){2,3}"
             r"|\([0-9]{2,5}\)[ -]?[0-9]{2,4}(?:[ .-]?[0-9]{2,4}){1,2}|[0-9]{3}[ .-][0-9]{3}[ .-][0-9]{4}"
             r"|0[0-9]{2,4}[ /-][0-9]{3,4}(?:[ -]?[0-9]{2,4}){1,2})(?![0-9])",
    "name": rf"\b(?:{FEMALE}|{MALE})\b\.? (?:\p{{Lu}}\. ?)*{PART}(?:[ -](?:\p{{Lu}}\. ?)*{PART}){{0,3}}",
}
ANY = "|".join(f"(?:{x})" for x in PATTERNS.values())
#: A text without any of these has no personal data; finding that out is far cheaper than trying the patterns.
SIGNS = ("Mr", "Ms", "Miss", "Herr", "Frau", "Monsieur", "Madame", "Mme", "Señor", "Sr", "Господин", "Госпожа")
SYLLABLES = {
    "latin": "ba be bi bo da de do fa fe ga go ha he jo ka ke la le li lo ma me mi mo na ne no pa ra re ro sa".split(),
    "cyrillic": "ба бе би бо ва ве ви во да де до за зе ка ко ла ле ли ло ма ме ми мо на не но па ра ре ро са та".split(),
}


def _number(i: Column | int) -> Column:
    """The ``i``-th number below 4096 of the row's ``stream`` of random hexadecimal digits."""
    place = F.pmod(F.lit(i), F.lit(85)) * 3 + 1
    return F.conv(F.col("stream").substr(place, F.lit(3)), 16, 10).cast("int")


def _same_form(text: Column) -> Column:
    """``text`` with each digit and each Latin letter replaced by another of its sort."""
    def other(c: Column, i: Column) -> Column:
        letter = F.char(F.when(c.rlike("[a-z]"), 97).otherwise(65) + _number(i) % 26)
        return (F.when(c.rlike("[0-9]"), (_number(i) % 10).cast("string"))
                .when(c.rlike("[A-Za-z]"), letter).otherwise(c))
    return F.array_join(F.transform(F.split(text, ""), other), "")


def _email(text: Column) -> Column:
    return F.concat(_same_form(F.substring_index(text, "@", 1)), F.lit("@mail"), _number(80), F.lit(".example.org"))


def _ip(text: Column) -> Column:
    return F.concat_ws(".", *(_number(i) % 254 + 1 for i in range(4)))


def _phone(text: Column) -> Column:
    """The country code stays."""
    code = r"^\+[0-9]{1,3}(?=[ (-])"
    return F.concat(F.regexp_extract(text, code, 0), _same_form(F.regexp_replace(text, code, "")))


def _card(text: Column) -> Column:
    """The first digit stays, and the last one makes the number valid."""
    body = F.concat(text.substr(1, 1), _same_form(text.substr(F.lit(2), F.length(text) - 2)))
    digits = F.transform(F.regexp_extract_all(body, F.lit("[0-9]"), 0), lambda c: c.cast("int"))
    doubled = F.transform(digits, lambda d, i: F.when(i % 2 == 1, d).otherwise(d * 2 - F.when(d > 4, 9).otherwise(0)))
    return F.concat(body, F.pmod(-F.aggregate(doubled, F.lit(0), lambda a, d: a + d), F.lit(10)).cast("string"))


def _name(text: Column) -> Column:
    """The title with another name in the same alphabet that ends as the title's gender has it."""
    female = text.rlike(rf"^{FEMALE}\b")

    def names(script: str, male: str, other: str) -> Column:
        parts = F.array(*map(F.lit, SYLLABLES[script]))

        def word(_: Column, i: Column) -> Column:
            picks = [F.get(parts, _number(i * 4 + k) % len(SYLLABLES[script])) for k in range(4)]
            return F.initcap(F.concat(*picks, F.when(female, other).otherwise(male)))
        return F.array_join(F.transform(F.split(F.regexp_replace(text, r"^\S+ ", ""), " "), word), " ")

    return F.concat(F.regexp_extract(text, r"^\S+ ", 0), F.when(
        text.rlike(r"\p{IsCyrillic}$"), names("cyrillic", "н", "на")).otherwise(names("latin", "n", "na")))


FORMS = {"email": _email, "ip": _ip, "card": _card, "phone": _phone, "name": _name}


def draw(values: DataFrame, key: str, rounds: int = 50) -> DataFrame:
    """(value, kind, surrogate) for distinct (value, kind), no two alike and none a value itself.

    In each round a surrogate belongs to the value that drew it first, by round and then by name; the others draw
    again.  Raises an error if some value finds none in ``rounds`` rounds.
    """
    def surrogate(rows: DataFrame) -> DataFrame:
        seed = F.concat_ws("|", F.lit(key), "kind", "value", "draw")
        drawn = F.lit(None).cast("string")
        for kind, form in FORMS.items():
            drawn = F.when(F.col("kind") == kind, form(F.col("value"))).otherwise(drawn)
        return (rows.withColumn("stream", F.concat(*(F.sha2(F.concat(seed, F.lit(f"|{x}")), 256) for x in "abcd")))
                .withColumn("surrogate", drawn).drop("stream"))

    done = written(surrogate(values.withColumn("draw", F.lit(0))), "surrogates")
    real = values.select(F.col("value").alias("surrogate"), F.lit(True).alias("real"))
    for _ in range(rounds):
        first = done.groupBy("surrogate").agg(F.min(F.struct("draw", "value")).alias("first"))
        checked = (done.join(first, "surrogate").join(real, "surrogate", "left")
                   .withColumn("taken", F.col("real").isNotNull() | (F.col("first.value") != F.col("value")))
                   .select("value", "kind", "draw", "surrogate", "taken"))
        checked = written(checked, "surrogates")
        again = checked.where("taken")
        if again.isEmpty():
            return checked.select("value", "kind", "surrogate")
        again = again.select("value", "kind", (F.col("draw") + 1).alias("draw"))
        done = written(checked.where("not taken").drop("taken").unionByName(surrogate(again)), "surrogates")
    raise RuntimeError("too few surrogates of some form for the values found")


def personal_values(text: Column) -> Column:
    """All places with personal data, in their order; none for null."""
    none = F.array().cast("array<string>")
    hint = reduce(or_, (text.contains(x) for x in SIGNS), text.contains("@") | text.rlike("[0-9]"))
    return F.when(hint, F.regexp_extract_all(text, F.lit(ANY), 0)).otherwise(none)


def _is_name(value: Column) -> Column:
    return value.rlike(rf"^(?:{FEMALE}|{MALE})\.? ")


def _bare(name: Column) -> Column:
    """``name`` without its title."""
    return F.regexp_replace(name, r"^\S+ ", "")


def _units(value: Column) -> Column:
    """What gets a surrogate of its own: each part of a name, behind one title for each gender, or the whole value."""
    title = F.when(value.rlike(rf"^{FEMALE}\b"), "Mrs ").otherwise("Mr ")
    return F.when(_is_name(value), F.transform(F.regexp_extract_all(_bare(value), F.lit(PART), 0),
                                               lambda part: F.concat(title, part))).otherwise(F.array(value))


def _mention(parts: Column) -> Column:
    """Pattern of any of the names ``parts`` as a word of its own."""
    return F.concat(F.lit(r"(?<!\p{L})(?:"), parts, F.lit(r")(?!\p{L})"))


def _renamed(text: Column, names: Column, pairs: Column) -> Column:
    """``text`` with the surrogates of all ``names``."""
    return F.aggregate(names, text, lambda t, name: F.regexp_replace(
        t, _mention(_bare(name)), _bare(F.try_element_at(pairs, name))))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in ``text`` and a column n_replaced, the number of places changed.

    ``key`` is secret; the same key gives the same surrogates for the same corpus.  Null texts stay null.  Documents
    without personal data are passed on without a shuffle.  An empty table gives an empty result.
    """
    found, pairs, count = (free_name(docs, x) for x in ("found_values", "value_pairs", "n_replaced"))
    rows = written(docs.withColumn(found, personal_values(F.col("text"))), "personal")
    clean = rows.where(F.size(found) == 0).withColumn(count, F.lit(0)).select(*docs.columns, count)
    # Documents with the same values share one row here, so a much copied text costs no more than another.
    lists = written(rows.where(F.size(found) > 0).select(found).distinct(), "values")
    single = lists.select(found, F.explode(F.array_distinct(F.flatten(F.transform(found, _units)))).alias("value"))
    kind = F.lit("name")
    for name, pattern in reversed(PATTERNS.items()):
        kind = F.when(F.col("value").rlike(f"^(?:{pattern})$"), name).otherwise(kind)
    drawn = draw(single.select("value").distinct().withColumn("kind", kind), key)
    tables = (single.join(drawn, "value").groupBy(found)
              .agg(F.map_from_entries(F.collect_list(F.struct("value", "surrogate"))).alias(pairs)))
    table = F.col(pairs)

    def new(value: Column) -> Column:
        initial = F.concat(_bare(F.try_element_at(table, F.get(_units(value), 0))).substr(1, 1), F.lit("."))
        title = F.regexp_extract(value, r"^\S+ ", 0)
        name = F.regexp_replace(_renamed(_bare(value), _units(value), table), F.lit(INITIAL), initial)
        return F.when(_is_name(value), F.concat(title, name)).otherwise(F.try_element_at(table, value))

    names = F.array_distinct(F.flatten(F.transform(F.filter(found, _is_name), _units)))
    between = F.split("text", ANY)
    any_name = _mention(F.array_join(F.transform(names, _bare), "|"))
    mentions = F.when(F.size(names) > 0, F.aggregate(
        between, F.lit(0), lambda n, part: n + F.regexp_count(part, any_name))).otherwise(0)
    text = F.array_join(F.zip_with(F.transform(between, lambda part: _renamed(part, names, table)), F.concat(
        F.transform(found, new), F.array(F.lit(""))), lambda a, b: F.concat(a, b)), "")
    changed = (rows.where(F.size(found) > 0).join(tables, found)
               .select(*(text.alias(c) if c == "text" else F.col(c) for c in docs.columns),
                       (F.size(found) + mentions).alias(count)))
    return clean.unionByName(changed)
