"""Replace personal data in text by invented data of the same kind.

Detected are e-mail addresses, telephone numbers, IPv4 addresses, payment card
numbers and names after a form of address.

Spellings of one entity share a surrogate in every document and every run with the
same key. An entity is therefore known by a normal form: the digits of a number, a
lower-case address, a surname and a given name each by itself in lower case. So
"Mrs. Ada Smith", "Mrs. SMITH" and "Mr. Smith" stay one family. A number with and
without its country code counts as two. A surrogate is drawn by a keyed hash of the
normal form and written as each mention was: separators and length of a number, its
valid check digit if it had one, capitals, the script and gender of a name.

Distinct entities must stay distinct, and a surrogate must not be an entity of the
corpus; only given names may, since their surnames tell them apart. Each attempt
therefore draws for all open entities, compares the draws with all entities and all
surrogates given so far, and settles those that are free; the others draw again. Names
grow by a syllable with every attempt, and numbers whose own format keeps giving taken
ones get a wider format, so there are always enough surrogates. Texts are cut at the same
pattern that finds the entities and joined again around their surrogates.

Everything is built-in SQL functions. Null texts stay null; texts without
entities are passed on as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuenca.session import shared_dir

EMAIL = r"(?<![A-Za-z0-9_%+-])[A-Za-z0-9][A-Za-z0-9._%+-]*+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
PHONE = r"\+(?<![\w+]\+)\d{1,3}[ .-]?(?:\(\d{2,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,3}(?!\d)"
#: Without a country code: an area code in parentheses, or three groups of digits.
LOCAL = r"(?<![\w(])\((?:0\d{1,4}|[2-9]\d{2})\) ?\d{3,4}[ .-]?\d{3,5}(?!\d)|(?<![\w.+-])[2-9]\d{2}[.-]\d{3}[.-]\d{4}(?!\d|[.-]\d)"
CARD = r"(?<![\d.])\d(?:[ -]?\d){12,18}(?![\d])"
ADDRESS = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\d|\.\d)"
#: Forms of address, by the gender they tell.
FEMALE = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "госпожа")
MALE = ("Mr", "Herr", "Monsieur", "Señor", "Sr", "господин")
NAME = rf"(?=\p{{Lu}})(?:(?<=\b(?:{'|'.join(FEMALE + MALE)})\s)|(?<=\b(?:{'|'.join(FEMALE + MALE)})\.\s))\p{{Lu}}[\p{{L}}'-]+(?: \p{{Lu}}[\p{{L}}'-]+)?"
ENTITY = f"{EMAIL}|{PHONE}|{CARD}|{LOCAL}|{ADDRESS}|{NAME}"
#: Every entity brings one of these, which are much quicker to look for.
HINT = rf"[@0-9]|\b(?:{'|'.join(FEMALE + MALE)})\b"

#: Country codes of one, two and three digits.
COUNTRY = r"^[+](?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3}|[0-9])"
#: Draws of a number in its own format before the format counts as used up.
OWN_FORMAT = 8

#: Given names to draw from, by script and gender.
GIVEN = {
    ("latin", "f"): ("Anna", "Clara", "Elena", "Julia", "Laura", "Maria", "Nora", "Sara"),
    ("latin", "m"): ("Adrian", "Daniel", "Erik", "Jonas", "Lucas", "Martin", "Oscar", "Victor"),
    ("cyrillic", "f"): ("Анна", "Вера", "Елена", "Ирина", "Мария", "Нина", "Ольга", "Юлия"),
    ("cyrillic", "m"): ("Антон", "Борис", "Виктор", "Иван", "Максим", "Олег", "Павел", "Юрий"),
}
#: How invented given names end once those are used up.
ENDINGS = {("latin", "f"): "na", ("latin", "m"): "n", ("cyrillic", "f"): "на", ("cyrillic", "m"): "н"}
#: Syllables of invented names, by script.
SYLLABLES = {
    "latin": ("ba", "de", "fi", "go", "ka", "le", "mi", "no", "pa", "re", "sa", "te", "vi", "lo", "ru", "zan"),
    "cyrillic": ("ба", "де", "ви", "го", "ка", "ле", "ми", "но", "па", "ре", "са", "те", "ви", "ло", "ру", "зан"),
}


def found_entities(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0))


def _kind(value: Column) -> Column:
    digits = F.length(F.regexp_replace(value, "[^0-9]", ""))
    return (
        F.when(value.contains("@"), "email").when(value.rlike("^[+(]"), "phone").when(value.rlike(r"^\d+(?:\.\d+){3}$"), "address")
        .when(value.rlike(r"^\d"), F.when(digits > 12, "card").otherwise("phone")).otherwise("name")
    )


def entities_of(value: Column, gender: Column) -> Column:
    """What a mention names, as structs (kind, entity, gender, written); a full name names a given name and a family."""
    def entity(kind: Column | str, normal: Column, written: Column, of: Column | None = None) -> Column:
        kind = F.lit(kind) if isinstance(kind, str) else kind
        return F.struct(kind.alias("kind"), normal.alias("entity"), (F.lit("-") if of is None else of).alias("gender"), written.alias("written"))

    kind, given, family = _kind(value), F.substring_index(value, " ", 1), F.substring_index(value, " ", -1)
    surname = entity("family", F.lower(family), family)
    number = entity(kind, F.regexp_replace(value, "[^0-9+]", ""), value)
    return (
        F.when((kind == "name") & value.contains(" "), F.array(entity("given", F.lower(given), given, gender), surname))
        .when(kind == "name", F.array(surname)).when(kind.isin("phone", "card"), F.array(number)).otherwise(F.array(entity(kind, F.lower(value), value)))
    )


def as_written(surrogate: Column, kind: Column, written: Column) -> Column:
    """A surrogate in the way of a mention: its separators between the digits, its capitals."""
    digits = F.split(F.ltrim(surrogate, F.lit("+")), "")
    number = F.array_join(F.zip_with(F.split(written, "[0-9]", -1), digits, lambda mark, d: F.concat(F.coalesce(mark, F.lit("")), F.coalesce(d, F.lit("")))), "")
    name = F.when(written == F.upper(written), F.upper(surrogate)).otherwise(F.initcap(surrogate))
    return F.when(kind.isin("phone", "card"), number).when(kind.isin("given", "family"), name).otherwise(surrogate)


def _pick(words: tuple[str, ...], stream: str, at: int) -> str:
    """SQL for one of ``words``, chosen by two hexadecimal digits of the stream."""
    listed = ", ".join(f"'{w}'" for w in words)
    return f"element_at(array({listed}), 1 + int(conv(substring({stream}, {at}, 2), 16, 10)) % {len(words)})"


def _in_format(stream: str, more: int) -> str:
    """SQL for ``entity`` and ``more`` digits, every digit replaced by one of the stream; only a zero in front stays, or comes, there."""
    digit = f"string(pmod(int(conv(substring({stream}, 2 * i + 1, 2), 16, 10)), 10))"
    first = f"string(1 + pmod(int(conv(substring({stream}, 2 * i + 1, 2), 16, 10)), 9))"
    return f"""array_join(transform(split(concat(entity, '{'0' * more}'), ''), (c, i) ->
        case when not c rlike '^[0-9]$' or i = 0 and c = '0' then c when i = 0 then {first} else {digit} end), '')"""


def _check_digit(number: str) -> str:
    """SQL for ``number`` with its last digit set so that the Luhn sum is right."""
    digits = f"reverse(split(regexp_replace({number}, '[^0-9]', ''), ''))"
    total = f"""aggregate(transform({digits}, (d, i) -> case when i = 0 then 0 when i % 2 = 1
        then int(d) * 2 div 10 + int(d) * 2 % 10 else int(d) end), 0L, (a, b) -> a + b)"""
    return f"concat(substring({number}, 1, length({number}) - 1), string(pmod(10 - {total} % 10, 10)))"


def _surrogate(attempt: int, key: str) -> Column:
    """A draw for the columns ``kind``, ``entity`` and ``gender``, in normal form."""
    secret = key.replace("\\", "\\\\").replace("'", "\\'")
    stream = f"sha2(concat_ws('|', '{secret}', '{attempt}', kind, gender, entity), 512)"
    octet = lambda at: f"string(1 + int(conv(substring({stream}, {at}, 4), 16, 10)) % 254)"
    user = f"translate(substring({stream}, 1, 12), '0123456789', 'ghijkmnpqr')"
    wider = max(0, attempt + 1 - OWN_FORMAT)
    number = _in_format(stream, wider)
    address = f"concat_ws('.', {octet(1)}, {octet(5)}, {octet(9)}, {octet(13)})"
    if wider:  # the range of longer addresses that is reserved for examples
        address = "concat_ws(':', '2001:db8', " + ", ".join(f"substring({stream}, {at}, 4)" for at in range(1, 25, 4)) + ")"
    country = f"regexp_extract(entity, '{COUNTRY}', 0)"

    def syllables(script: str, n: int) -> str:
        return ", ".join(_pick(SYLLABLES[script], stream, at) for at in range(5, 5 + 2 * n, 2))

    more = min(attempt, 50)
    name = "case"
    for (script, gender), given in GIVEN.items():
        invented = f"concat({syllables(script, 2 + more)}, '{ENDINGS[script, gender]}')" if attempt else f"lower({_pick(given, stream, 3)})"
        test = f"entity {'' if script == 'cyrillic' else 'not '}rlike '[\\\\p{{IsCyrillic}}]'"
        name += f" when kind = 'given' and gender = '{gender}' and {test} then {invented}"
        if gender == "f":
            name += f" when kind = 'family' and {test} then concat({syllables(script, 4 + more)})"
    name += " end"
    return F.expr(f"""case kind
        when 'email' then concat({user}, '@', substring({stream}, 20, 6), '.example.org')
        when 'address' then {address}
        when 'phone' then concat({country}, substring({number}, length({country}) + 1))
        when 'card' then case when right({_check_digit('entity')}, 1) = right(entity, 1) then {_check_digit(number)} else {number} end
        else {name} end""")


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """(kind, entity, gender, surrogate) for distinct (kind, entity, gender).

    Within a kind no surrogate occurs twice, nor, but for given names, among the entities.
    """
    shared_dir(entities.sparkSession)
    known = ["kind", "entity", "gender"]
    left = entities.select(known).checkpoint()
    taken = left.filter("kind <> 'given'").select("kind", F.col("entity").alias("surrogate"))
    done = None
    attempt = 0
    while done is None or not left.isEmpty():
        drawn = left.withColumn("surrogate", _surrogate(attempt, key))
        # of equal draws the least entity keeps its own
        first = drawn.groupBy("kind", "surrogate").agg(F.min(F.struct("entity", "gender")).alias("owner"))
        free = first.join(taken, ["kind", "surrogate"], "left_anti")
        settled = free.select("kind", "owner.entity", "owner.gender", "surrogate").checkpoint()
        done = settled if done is None else done.unionAll(settled)
        taken = taken.unionAll(settled.select("kind", "surrogate"))
        left = left.join(settled.select(known), known, "left_anti").checkpoint()
        attempt += 1
    return done


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with every detected entity of ``text`` replaced; other columns and rows are unchanged."""
    names = docs.columns
    text = F.col("text")
    # a text is known by three hashes and its length, so copies are treated once and ids may repeat or be null
    mark = F.struct(F.xxhash64(text), F.hash(text), F.crc32(text), F.length(text))
    female = "|".join(FEMALE)
    has_any = F.coalesce(F.when(text.rlike(HINT), text.rlike(ENTITY)), F.lit(False))
    with_any = docs.filter(has_any)
    before = F.split(text, ENTITY)
    gender = F.when(F.col("piece").rlike(rf"(?:^|\W)(?:{female})\.?\s$"), "f").otherwise("m")
    found = (
        with_any.select(mark.alias("mark"), F.posexplode(F.arrays_zip(found_entities(text).alias("value"), F.transform(before, lambda p: F.right(p, F.lit(12))).alias("piece"))).alias("at", "found"))
        .select("mark", "at", "found.value", F.col("found.piece").alias("piece"))
        .filter("value is not null")
        .dropDuplicates(["mark", "at"])
        .select("mark", "at", F.posexplode(entities_of(F.col("value"), gender)).alias("part", "named"))
        .select("mark", "at", "part", "named.*")
        .checkpoint()
    )
    given = assign_surrogates(found.select("kind", "entity", "gender").distinct(), key)
    in_order = lambda place: F.transform(F.sort_array(F.collect_list(F.struct(place, "surrogate"))), lambda x: x["surrogate"])
    by_text = (
        found.join(given, ["kind", "entity", "gender"])
        .select("mark", "at", "part", as_written(F.col("surrogate"), F.col("kind"), F.col("written")).alias("surrogate"))
        .repartition("mark")  # serves both groupings
        .groupBy("mark", "at").agg(F.array_join(in_order("part"), " ").alias("surrogate"))
        .groupBy("mark").agg(in_order("at").alias("surrogates"))
    )
    inner = F.struct(*(F.col(c) for c in names))
    rows = with_any.select(inner.alias("row"), mark.alias("mark")).join(by_text, "mark", "left")
    pieces = F.split(F.col("row.text"), ENTITY, -1)
    new = F.array_join(F.zip_with(pieces, "surrogates", lambda piece, s: F.concat(piece, F.coalesce(s, F.lit("")))), "")
    replaced = rows.select(*(new.alias("text") if c == "text" else F.col("row")[c].alias(c) for c in names))
    return docs.filter(~has_any).unionAll(replaced)
