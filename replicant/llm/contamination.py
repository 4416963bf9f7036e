"""Finds passages of test items in documents, by winnowing.

Of every few neighbouring word groups the one with the least hash is kept as a
fingerprint, in documents and items alike.  A passage of the searched length
holds a whole such row of groups, so both sides keep the same one of them.
Fingerprints that both sides have are joined, and each hit is extended to its
left and right by comparing the words.  Everything is a DataFrame expression.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from replicant.plans.scratch import scratch_dir

PASSAGE = 10  # words in a row that count as a match; a shorter item counts as a whole
GROUP = 6  # words in a group; PASSAGE - GROUP + 1 groups compete for a fingerprint
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# The last bits of a hash give way to the group's place among those it competes with.
PLACE = 7


def words_of(text: Column) -> Column:
    """Lower-cased words of a text: digits, letters from a to z and everything beyond ASCII; none for null."""
    text = F.coalesce(text, F.lit(""))
    # Only letters of ASCII change, for which lower() is the faster way where a text has no others.
    lowered = F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, CAPITALS, SMALL))
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def with_fingerprints(rows: DataFrame, passage: int, group: int) -> DataFrame:
    """Adds `prints`, the fingerprints (value, at) of all passages of a row's `words`; `at` is where the group starts."""
    rivals = passage - group + 1

    def value(word: Column, i: Column) -> Column:
        return F.xxhash64(word, *[F.get("words", i + n) for n in range(1, group)]).bitwiseAND(F.lit(~PLACE))

    def least(own: Column, i: Column) -> Column:
        return F.least(own, *[F.get("groups", i + n).bitwiseOR(F.lit(n).cast("long")) for n in range(1, rivals)]) if rivals > 1 else own

    def head(column: str, less: int) -> Column:
        return F.slice(column, F.lit(1), F.greatest(F.size(column) - less, F.lit(0)))

    def moved(i: Column) -> Column:
        # The same group stands one place nearer to the start in the next row of rivals.
        return (i == 0) | (F.get("kept", i) + 1 != F.get("kept", i - 1))

    def fingerprint(i: Column) -> Column:
        kept = F.get("kept", i)
        return F.struct(kept.bitwiseAND(F.lit(~PLACE)).alias("value"), (i + kept.bitwiseAND(F.lit(PLACE)).cast("int")).alias("at"))

    rows = rows.withColumn("groups", F.transform(head("words", group - 1), value)).withColumn("kept", F.transform(head("groups", rivals - 1), least))
    places = F.filter(F.transform("kept", lambda kept, i: i), moved)
    return rows.withColumn("prints", F.transform(places, fingerprint)).drop("groups", "kept")


def surroundings(rows: DataFrame, reach: int, group: int) -> DataFrame:
    """In place of `words` the words of the group that starts `at`, and up to `reach` words before (nearest first) and after it."""
    at = F.col("at")
    before = F.slice("words", F.greatest(at - reach, F.lit(0)) + 1, F.least(at, F.lit(reach)))
    parts = {"before": F.reverse(before), "group": F.slice("words", at + 1, F.lit(group)), "after": F.slice("words", at + group + 1, F.lit(reach))}
    return rows.withColumns(parts).drop("words")


def agreeing(mine: str, theirs: str) -> Column:
    """Number of equal words at the start of two lists."""
    same = F.zip_with(mine, theirs, lambda a, b: F.coalesce(a == b, F.lit(False)))
    differs = F.array_position(same, False).cast("int")
    return F.when(differs == 0, F.size(same)).otherwise(differs - 1)


def written(rows: DataFrame, path: str) -> DataFrame:
    """Rows as a table, so that no later filter computes their columns again, or for every word."""
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def fingerprinted(items: DataFrame, passage: int, group: int, folder: str) -> DataFrame:
    """A row per fingerprint of an item: ids, value, and the words of its group and around it."""
    prints = written(with_fingerprints(items, passage, group), f"{folder}/items")
    prints = prints.select("ids", "words", F.explode("prints").alias("print")).select("ids", "words", "print.*")
    return written(surroundings(prints, passage - group, group).drop("at"), f"{folder}/asked")


def compared(texts: DataFrame, asked: DataFrame, passage: int, group: int, path: str) -> DataFrame:
    """A row per text, whose `value` is null, and one per fingerprint that it shares with items, with the words around it.

    Only the former have the texts' columns other than digest.  Texts are read
    once and stay where they are: the fingerprints of all items, of which there
    are as many whatever the number of texts, go to every task.
    """
    # A null stands for the text itself.  explode() would first ask for the number of fingerprints, and find them anew for every word.
    found = F.explode_outer(F.concat(F.array(F.lit(None)), "prints"))
    rows = with_fingerprints(texts, passage, group).withColumn("print", found).drop("prints").select("*", "print.*").drop("print")
    known = F.broadcast(asked.select("value").distinct().withColumn("known", F.lit(True)))
    rows = rows.join(known, "value", "left").filter(F.col("known") | F.col("value").isNull()).drop("known")
    own = {name: F.when(F.col("value").isNull(), F.col(name)) for name in texts.columns if name not in ("digest", "words")}
    return written(surroundings(rows.withColumns(own), passage - group, group), path)


def matches(rows: DataFrame, asked: DataFrame, passage: int, group: int) -> DataFrame:
    """Passages that texts share with items: digest, the items' ids, start and stop (word numbers)."""
    # Equal texts have equal fingerprints, of which one is enough.
    hits = rows.filter(F.col("value").isNotNull()).select("digest", "value", "at", "before", "group", "after").distinct()
    both = hits.alias("text").join(asked.alias("item"), "value").filter("text.group = item.group")
    before, after = agreeing("text.before", "item.before"), agreeing("text.after", "item.after")
    spans = both.select("digest", "ids", (F.col("at") - before).alias("start"), (F.col("at") + group + after).alias("stop"))
    return spans.filter(F.col("stop") - F.col("start") >= passage).distinct()


def contaminated(docs: DataFrame, items: DataFrame, keep: tuple[str, ...] = ("doc_id",), text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """The kept columns, n_words, `spans` of words shared with test items (start and stop) and `items`, the ids of these items.

    Every passage of PASSAGE words that a text shares with an item is found;
    an item of fewer words is found as a whole.  Spans may overlap.  A null or
    empty text has no words and an item without words is in no text.  Equal
    texts have equal results, repeated rows stay repeated, ids are sorted as
    strings and a null id names no item.  Input columns of the result's names
    are replaced.
    """
    folder = scratch_dir(docs.sparkSession, "contamination")
    results = ["n_words", "spans", "items"]
    kept = [F.col(f"`{name}`").alias(f"kept {name}") for name in keep if name not in results]
    texts = docs.select(*kept, F.col(f"`{text}`").cast("string").alias("text"))
    texts = texts.withColumns({"digest": F.sha1(F.coalesce("text", F.lit(""))), "words": words_of(F.col("text"))}).drop("text")

    asked = items.select(F.col(f"`{item}`").cast("string").alias("id"), words_of(F.col(f"`{item_text}`")).alias("words")).filter(F.size("words") > 0)
    asked = written(asked.groupBy("words").agg(F.collect_set("id").alias("ids")), f"{folder}/benchmark")
    prints = fingerprinted(asked.filter(F.size("words") >= PASSAGE), PASSAGE, GROUP, folder)
    rows = compared(texts.withColumn("n_words", F.size("words").cast("long")), prints, PASSAGE, GROUP, f"{folder}/documents")
    found = [matches(rows, prints, PASSAGE, GROUP)]
    # Shorter items are looked up as a whole, by as many lengths as they have.
    for row in asked.select(F.size("words").alias("length")).filter(F.col("length") < PASSAGE).distinct().collect():
        prints = fingerprinted(asked.filter(F.size("words") == row.length), row.length, row.length, f"{folder}/{row.length}")
        whole = compared(texts.select("digest", "words"), prints, row.length, row.length, f"{folder}/{row.length}/documents")
        found.append(matches(whole, prints, row.length, row.length))
    spans = reduce(DataFrame.unionByName, found).groupBy("digest").agg(F.collect_set(F.struct("start", "stop")).alias("spans"), F.collect_set("ids").alias("ids"))
    spans = spans.select("digest", F.array_sort("spans").alias("spans"), F.array_sort(F.array_distinct(F.flatten("ids"))).alias("items"))
    nothing = {"spans": "array<struct<start:int,stop:int>>", "items": "array<string>"}
    return rows.filter(F.col("value").isNull()).join(written(spans, f"{folder}/spans"), "digest", "left").select(
        *[F.col(f"kept {name}").alias(name) for name in keep if name not in results], "n_words",
        *[F.coalesce(name, F.array().cast(kind)).alias(name) for name, kind in nothing.items()])


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document belong to passages of the benchmark, and which items they come from."""
    docs, items = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    words = F.array_distinct(F.flatten(F.transform("spans", lambda span: F.sequence(span["start"], span["stop"] - 1))))
    return contaminated(docs, items).select(
        "doc_id", "n_words", F.size(words).cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))
