"""Secrets in text: candidates by pattern, false positives removed by a random forest.

A candidate is any value assigned to a credential's name, or a long run of letters, digits
and joining signs that holds a digit.  Most such runs are harmless: numbers, addresses,
digests.  The forest judges each by its length, by how often it changes between digits and
letters, by the share of it that known words cover, by the document's address and by the
words around it.  It learns from labelled findings; by default these are the clear cases, a
value assigned to a credential's name against plain numbers and declared digests, and it
then judges the unclear ones.

Everything runs on built-in column functions and Spark's own forest.
"""

from __future__ import annotations


from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowvalue.llm.storage import written

CREDENTIAL = (
    r"(?i:token|secret(?!ar)|passw|passphrase|api.?key|access.?key|private.?key|auth(?!or(?!i[sz]))|credential|bearer)"
)
#: What stands between a credential's name and its value: a closing quote, a sign, perhaps a type before it, a scheme.
SIGN = r"""\\?+["'`]?+\s*+(?::\s*+\w++ ++=(?= )|=>|:=|={1,3}+|:(?!:))(?:\*\*)?+(?:\s*+(?=\\?["'`])|[ \t]*+)(?:\\?["'`])?+(?i:(?:bearer|basic)[ \t]++)?+"""
#: A credential's name from the start of its run, up to where the value begins.
LEAD = rf"""(?<![\w+/-])(?=[\w+/-]*?{CREDENTIAL})[\w+/-]++(?:[ .](?i:key)\w*+)?+{SIGN}(?=.)"""
#: A value up to its closing quote, or without quotes up to a blank, less the punctuation that follows it.
VALUE = (
    r"""(?:(?<=\\["'`])[^"'`\\\n]++(?=\\["'`])|(?<=")(?:[^"\\\n]|\\.)++(?=")|(?<=')(?:[^'\\\n]|\\.)++(?=')|(?<=`)[^`\n]++(?=`)"""
    r"""|[^\s"'`<>]*[^\s"'`<>,;.)\]}])"""
)
RUN = r"(?<![\w+/-])(?=[\w+/-]*\d)[\w+/-]{16,}+={0,2}"
CANDIDATE = f"(?:{LEAD}{VALUE}|{RUN})"
#: Characters before and after a candidate that count as its neighbourhood.
BEFORE, AFTER = 48, 24
#: Most candidates, names included, that lie within ``BEFORE`` characters: none is shorter than "auth=x".
NEIGHBOURS = BEFORE // 6
ASSIGNED = CREDENTIAL + r"""\w*["']?\s*(?:[:=]|=>)?\s*["']?$"""
HARMLESS = (
    r"(?i)(?:sha\d*|md5|commit|checksum|digest|uuid|isbn|card|order|invoice|phone|(?-i:(?<![A-Z])I[dD]|(?<![A-Za-z])id))\W*$"
)
#: Names whose value may be a number; others, such as max_tokens or password_length, count something.
NUMBERED = r"(?i)(?:token|secret|passw(?:or)?d|passphrase|key|credential)\W*$"
#: Values that only refer to a secret: constants, variables to fill in, and, without quotes, calls.
REFERENCE, CALL = r"^(?:(?i:none|null|nil|true|false|undefined)$|\$[{(]|\{\{)", r"^[A-Za-z_][\w.]*[(\[]$"
#: What follows a word in a sentence, other than the end of its line.
SENTENCE = r"^(?:[.,;:!?)]|[ \t]+\p{L})"
EXAMPLE_PATH = r"(?i)(?:test|example|sample|docs?|tutorial)"

#: A word counts as known if it occurs this often in all documents.
KNOWN_WORD = 5
#: Most labelled findings that the forest is grown on, those whose hash comes first.
SAMPLE_FINDINGS = 20_000
TREES, DEPTH, SEED = 20, 6, 11

FEATURES = {
    "length": "length(value)",
    "changes": "(length(regexp_replace(regexp_replace(regexp_replace(value, '[0-9]+', '0'), '[a-z]+', 'a'), '[A-Z]+', 'A')) - 1) / length(value)",
    "digits": "regexp_count(value, '[0-9]') / length(value)",
    "capitals": "regexp_count(value, '[A-Z]') / length(value)",
    "variety": "size(array_distinct(split(value, ''))) / length(value)",
    "hexadecimal": "int(value rlike '^[0-9a-fA-F]+$')",
    "known_words": "known_letters / length(value)",
    "example_path": f"int(path rlike r'{EXAMPLE_PATH}')",
    "credential_near": f"int(before rlike r'{CREDENTIAL}')",
    "assigned": """int(before rlike r'[:=]\\s*"?$')""",
    "quoted": """int(after rlike r'^"')""",
    "harmless_near": f"int(before rlike r'{HARMLESS}')",
}

def candidates(docs: DataFrame) -> DataFrame:
    """``doc_id, path, start, value, before, after, named``: every candidate of every whole text.

    ``start`` counts characters; ``named`` tells values that are assigned to a credential's name.
    """
    found = docs.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("path"), "text", F.monotonically_increasing_id().alias("row")
    ).where(F.col("text").rlike(CANDIDATE))
    parts = found.select(
        "doc_id", "path", "row",
        F.regexp_extract_all("text", F.lit(CANDIDATE), 0).alias("matches"), F.split("text", CANDIDATE, -1).alias("gaps"),
    ).withColumn("ends", F.expr(f"zip_with(slice(gaps, 1, size(matches)), matches, (g, m) -> right(concat(right(g, {BEFORE}), m), {BEFORE}))"))
    earlier = f"array_join(slice(ends, greatest(i - {NEIGHBOURS}, 0) + 1, least(i, {NEIGHBOURS})), '')"
    each = parts.select(
        "doc_id", "path", "row",
        F.posexplode(F.arrays_zip(
            F.col("matches").alias("match"),
            F.expr(f"transform(slice(gaps, 1, size(matches)), (g, i) -> right(concat({earlier}, right(g, {BEFORE})), {BEFORE}))").alias("before"),
            F.expr(f"transform(slice(gaps, 2, size(matches)), g -> left(g, {AFTER}))").alias("after"),
            F.expr("transform(slice(gaps, 1, size(matches)), g -> length(g))").alias("gap"),
        )).alias("place", "found"),
    ).select("doc_id", "path", "row", "place", "found.*").withColumn("lead", F.regexp_extract("match", f"^{LEAD}", 0))
    so_far = Window.partitionBy("row").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    value = F.expr("substring(match, length(lead) + 1)")
    start = F.sum(F.col("gap") + F.length("match")).over(so_far) - F.length(value)
    return each.select(
        "doc_id", "path", start.cast("long").alias("start"), value.alias("value"), F.concat("before", "lead").alias("before"), "after",
        (F.col("lead") != "").alias("named"),
    )


def known_letters(values: DataFrame, docs: DataFrame) -> DataFrame:
    """``value, known_letters``: letters of each distinct value that lie in words the corpus knows."""
    pieces = values.select("value").distinct().select(
        "value", F.explode(F.regexp_extract_all(F.lower("value"), F.lit("[a-z]{3,}"), 0)).alias("word")
    )
    words = (
        docs.select(F.explode(F.split(F.lower("text"), r"\P{L}+")).alias("word")).where(F.length("word") >= 3)
        .groupBy("word").count().where(F.col("count") >= KNOWN_WORD)
    )
    return pieces.join(words, "word").groupBy("value").agg(F.sum(F.length("word")).alias("known_letters"))


def clear_cases(found: DataFrame) -> DataFrame:
    """``label`` for findings that their neighbourhood or form decides, 1 for secrets and 0 for harmless values; null for others."""
    value, before = F.col("value"), F.col("before")
    bare, number = ~before.rlike("[\"'`]$"), value.rlike(r"^\d+$")
    known = (F.length(value) < 4) | (F.col("known_letters") == F.length(value))
    sentence = bare & value.rlike(r"^\p{L}+$") & known & F.col("after").rlike(SENTENCE)
    counted = number & ((F.length(value) < 4) | ~before.rlike(NUMBERED))
    label = (
        F.when(F.col("named"), (~(sentence | counted | value.rlike(REFERENCE) | bare & value.rlike(CALL))).cast("double"))
        .when(number, 0.0)
        .when(before.rlike(ASSIGNED), 1.0)
        .when(before.rlike(HARMLESS), 0.0)
        .when(F.col("known_letters") > 0.6 * F.length(value), 0.0)
    )
    return found.withColumn("label", label)


def find_secrets(docs: DataFrame, labelled: DataFrame | None = None, least: float = 0.5) -> DataFrame:
    """``doc_id, start, value, probability, is_secret`` of every candidate in ``docs`` (``doc_id, text, source``).

    ``labelled`` holds judged findings (``value, label``) to learn from; without it the clear cases serve, and
    values assigned to a credential's name keep their label.  If the cases lack secrets or harmless values, the
    other candidates are secrets exactly if they follow a credential's name.  Null and empty texts have no candidates; repeated rows report theirs again.
    """
    raw = written(candidates(docs), "secret-candidates")
    found = written(
        raw.join(known_letters(raw, docs), "value", "left").fillna(0, ["known_letters"])
        .select("*", *[F.expr(sql).cast("double").alias(name) for name, sql in FEATURES.items()]),
        "secret-features",
    )
    found = clear_cases(found) if labelled is None else found.withColumn("label", F.lit(None).cast("double"))
    cases = found.where("label is not null") if labelled is None else found.drop("label").join(labelled.select("value", F.col("label").cast("double")).distinct(), "value")
    sample = written(
        cases.select("label", *FEATURES, F.xxhash64("value", "doc_id", "start").alias("order")).orderBy("order").limit(SAMPLE_FINDINGS),
        "labelled-findings",
    )
    if sample.select("label").distinct().count() < 2:
        judged = found.withColumn("probability", F.col("before").rlike(ASSIGNED).cast("double"))
    else:
        features = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=SEED).fit(features.transform(sample))
        judged = forest.transform(features.transform(found)).withColumn("probability", vector_to_array("probability")[1])
    judged = judged.withColumn("probability", F.when(F.col("named") & F.col("label").isNotNull(), F.col("label")).otherwise(F.col("probability")))
    return judged.select("doc_id", "start", "value", "probability", (F.col("probability") >= least).alias("is_secret"))


def redact(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with ``mark`` in place of every secret in ``text``; all rows, columns and other words stay.

    Each secret is replaced where it was found.  The same word elsewhere, such as the name of an account that is also
    its password, is a part of the text.  Of secrets that overlap one mark remains.
    """
    found = find_secrets(docs).where("is_secret").groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("start", "value"))).alias("found_values"))
    maybe = F.coalesce(F.col("text").rlike(CANDIDATE), F.lit(False))

    def replaced(done, secret):
        first = secret["start"].cast("int") + 1
        after = first + F.length(secret["value"])
        kept = F.substring(F.col("text"), done["next"], F.greatest(first - done["next"], F.lit(0)))
        marked = F.when(first < done["next"], done["out"]).otherwise(F.concat(done["out"], kept, F.lit(mark)))
        # Rows can share an id but not a text.
        here = (F.substring(F.col("text"), first, F.length(secret["value"])) == secret["value"]) & (after > done["next"])
        return F.when(here, F.struct(marked.alias("out"), after.alias("next"))).otherwise(done)

    start = F.struct(F.lit("").alias("out"), F.lit(1).alias("next"))
    cleaned = F.aggregate("found_values", start, replaced, lambda done: F.concat(done["out"], F.substring(F.col("text"), done["next"], F.length("text"))))
    changed = docs.where(maybe).join(found.withColumnRenamed("doc_id", "found_in"), F.col("doc_id") == F.col("found_in"), "left")
    changed = changed.withColumn("text", F.when(F.col("found_values").isNull(), F.col("text")).otherwise(cleaned))
    return docs.where(~maybe).unionByName(changed.select(docs.columns))
