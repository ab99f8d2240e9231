"""Surrogates: they do not run out, and spellings of one entity keep theirs."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from cuenca.llm import surrogates


def test_more_entities_than_surrogates_of_the_first_format(spark):
    # made-up surnames and given names, and every number of a short made-up format
    letters = F.translate(F.lpad(F.col("id").cast("string"), 6, "0"), "0123456789", "abcdefghij")
    names = spark.range(70_000).select(F.lit("family").alias("kind"), letters.alias("entity"), F.lit("-").alias("gender"))
    given = spark.range(3000).select(F.lit("given"), letters, F.lit("f"))
    phones = spark.range(1000).select(F.lit("phone"), F.concat(F.lit("+1"), F.lpad(F.col("id").cast("string"), 3, "0")), F.lit("-"))
    found = surrogates.assign_surrogates(names.unionAll(given).unionAll(phones), "made-up key").toPandas()
    assert len(found) == len(found.drop_duplicates(["kind", "entity"])) == len(found.drop_duplicates(["kind", "surrogate"])) == 74_000
    for kind in ("family", "phone"):
        rows = found[found["kind"] == kind]
        assert not set(rows["entity"]) & set(rows["surrogate"])


#: Made-up mentions; those of one line name the same entity.
SPELLINGS = [
    ["ada@site.com", "Ada@site.com", "ADA@SITE.COM"], ["bob@site.com"],
    ["+1 (743) 555-3824", "+17435553824", "+1 743 555 3824"], ["+1 743 555 3825"],
    ["(555) 123-4567", "555-123-4567", "555.123.4567"], ["(555) 123-4568"],
    ["4111 1111 1111 1111", "4111111111111111", "4111-1111-1111-1111"], ["4012888888881881"],
    ["10.2.3.4"], ["10.2.3.5"],
]


def plain(mention: str) -> str:
    return mention.lower() if "@" in mention or mention.count(".") == 3 else re.sub("[^0-9+]", "", mention)


def test_spellings_of_an_entity_agree_and_entities_stay_distinct(spark):
    mentions = [(i, m) for i, line in enumerate(SPELLINGS) for m in line]
    table = spark.createDataFrame([(n, f"see {m} now") for n, (_, m) in enumerate(mentions)], "doc_id long, text string")
    out = dict(tuple(r) for r in surrogates.replace_personal_data(table, "made-up key").collect())
    new = [out[n].removeprefix("see ").removesuffix(" now") for n in range(len(mentions))]
    for (i, a), x in zip(mentions, new):
        assert x != a and plain(x) != plain(a)
        if "@" not in a and a.count(".") < 3:
            assert re.sub("[0-9]", "0", x) == re.sub("[0-9]", "0", a)
        for (j, _), y in zip(mentions, new):
            assert (plain(x) == plain(y)) == (i == j)


def test_a_family_keeps_its_name_and_given_names_tell_its_members_apart(spark):
    # made-up people
    text = "Mrs. Ada Smith|Mrs. Smith|Mrs. ADA SMITH|Mr. Smith|Mrs. Eva Smith|Mrs. Ada Jones|Mr Jones|госпожа Анна Петрова|госпожа Петрова"
    table = spark.createDataFrame([(1, text), (2, "Ms. Smith"), (3, None), (4, "")], "doc_id long, text string")
    out = dict(tuple(r) for r in surrogates.replace_personal_data(table, "made-up key").collect())
    assert out[3] is None and out[4] == ""
    names = [m.split(" ")[1:] for m in out[1].split("|")]
    (ada, smith), eva, jones, anna = names[0], names[4][0], names[6][0], names[7]
    assert names == [[ada, smith], [smith], [ada.upper(), smith.upper()], [smith], [eva, smith], [ada, jones], [jones], anna, anna[1:]]
    assert len({ada, eva}) == 2 and len({smith, jones, "Smith", "Jones"}) == 4
    assert all(re.fullmatch("[А-Я][а-я]+", part) for part in anna)
    assert out[2] == f"Ms. {smith}"
