"""Secrets in texts, with false positives removed by a random forest.

Long values that hold a digit or begin like a known kind of credential are
candidates, and so is whatever is assigned to a credential's name.  Each is
described by its length, its changes between kinds of character, how much of it
dictionary words cover, its path and address marks and the words around it.  A
random forest trained on labelled findings decides which candidates are
secrets.  Every step is a DataFrame operation inside the JVM.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipshape.llm.common import bounded_sample, free_name
from shipshape.session import shared_dir

LEAST = 16  # characters of a candidate that no credential's name introduces
MASK = "[SECRET]"
CONTEXT = 200  # last characters that are kept of each word or name before a value
#: Names that introduce a credential.
NAMES = r"(?i)(token|secret|passw|pwd|api_?key|access_?key|private_?key|auth|bearer|credential)"
#: Fixed beginnings of well-known kinds of credentials.
PREFIXES = r"^(AKIA|ASIA|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|sk_live_|rk_live_|AIza|eyJ)"
#: The end of a text that assigns what follows to a credential's name.
ASSIGNS = NAMES + r"""[\w.-]*(["'\])]*\s*[=:]+>?|(?<=bearer))\s*["'(\[{]*$"""
#: Marks between values, and a value with its base64 padding.
MARKS = r"""\s"'`=:;,(){}\[\]<>!*$%&#|"""
VALUE = rf"([{MARKS}]*)([^{MARKS}]+(?:={{1,2}}(?![^{MARKS}]))?)"
FEATURES = ["size", "runs", "digits", "capitals", "covered", "path_marks", "address_marks",
            "hexadecimal", "known", "named", "assigned", "word_before", "word_after"]


def candidates(text: Column) -> Column:
    """Array of ``value`` with two words and the name ``before`` and one word
    ``after``: all values of LEAST or more characters with a digit or a known
    beginning, and all that are assigned to a credential's name, stripped of
    quotes and punctuation around them.  Of the words and the name before a
    value the last CONTEXT characters count.  Null for a null text."""
    def word(words: Column, at: Column) -> Column:
        return F.coalesce(F.get(words, at), F.lit(""))

    def end(value: Column) -> Column:
        return F.substring(value, -CONTEXT, CONTEXT)

    def long(value: Column) -> Column:
        return (F.length(value) >= LEAST) & (value.rlike("[0-9]") | value.rlike(PREFIXES))

    def earlier(text: Column, i: Column) -> Column:
        return F.concat_ws(" ", word(text["ends"], i - 2), word(text["ends"], i - 1))

    def may_hold(text: Column, i: Column) -> Column:
        own = text["words"][i]
        return ((F.length(own) >= LEAST) & own.rlike("[0-9]|" + PREFIXES[1:])) \
            | (own.rlike("(?i)[=:]|bearer") & own.rlike(NAMES)) | own.rlike("^[=:]") \
            | (word(text["ends"], i - 1).rlike("(?i)([=:>]|bearer|^[\"'(\\[{])[\"'(\\[{]*$")
               & earlier(text, i).rlike(ASSIGNS))

    def within(text: Column, i: Column) -> Column:
        def values(parts: Column) -> Column:
            # name="value" in one word: the name belongs to the words before
            def name(k: Column) -> Column:
                return F.nullif(F.concat(end(word(parts["values"], k - 1)), end(parts["marks"][k])),
                                F.lit(""))

            return F.filter(F.transform(parts["values"], lambda value, k: F.struct(
                value.alias("value"), F.concat_ws(" ", parts["earlier"], name(k)).alias("before"),
                word(text["starts"], i + 1).alias("after"))),
                lambda c: long(c["value"]) | c["before"].rlike(ASSIGNS))

        own = text["words"][i]
        parts = F.struct(F.regexp_extract_all(own, F.lit(VALUE), F.lit(1)).alias("marks"),
                         F.regexp_extract_all(own, F.lit(VALUE), F.lit(2)).alias("values"),
                         earlier(text, i).alias("earlier"))
        return F.transform(F.array(parts), values)[0]

    def found(text: Column) -> Column:
        places = F.filter(F.sequence(F.lit(0), F.size(text["words"]) - 1),
                          lambda i: may_hold(text, i))
        return F.flatten(F.transform(places, lambda i: within(text, i)))

    def with_ends(words: Column) -> Column:
        return F.struct(words.alias("words"), F.transform(words, end).alias("ends"),
                        F.transform(words, lambda w: F.substring(w, 1, 40)).alias("starts"))

    # Each lambda binds its argument once; a plain reference would split and
    # cut the words again per element.
    return F.transform(F.transform(F.array(F.split(text, r"\s+")), with_ends), found)[0]


def described(found: DataFrame, dictionary: list[str]) -> DataFrame:
    """Add FEATURES to findings with ``value``, ``before`` and ``after``."""
    value, size = F.col("value"), F.length("value").cast("double")
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(
        value, "[a-z]+", "a"), "[A-Z]+", "A"), "[0-9]+", "0")
    words = "|".join(w for w in dictionary if w.isalnum()) or "(?!)"
    uncovered = F.length(F.regexp_replace(F.lower(value), words, ""))
    columns = {
        "size": size, "runs": F.length(kinds) / size,
        "digits": F.length(F.regexp_replace(value, "[^0-9]", "")) / size,
        "capitals": F.length(F.regexp_replace(value, "[^A-Z]", "")) / size,
        "covered": 1 - uncovered / size,
        "path_marks": F.length(F.regexp_replace(value, r"[^/\\.]", "")) / size,
        "address_marks": value.rlike("@|://|^www[.]"),
        "hexadecimal": value.rlike("^([0-9a-f]+|[0-9A-F]+)$"),
        "known": value.rlike(PREFIXES), "named": F.col("before").rlike(NAMES),
        "assigned": F.col("before").rlike(ASSIGNS),
        "word_before": F.col("before").rlike(r"\p{L}{3,}$"),
        "word_after": F.col("after").rlike(r"^\p{L}{3,}"),
    }
    return found.withColumns({k: c.cast("double") for k, c in columns.items()})


def presumed_label(value: Column, before: Column) -> Column:
    """Label for findings nobody has judged: 1 for long values of a well-known
    kind, for random-looking ones under a credential's name, and for those
    assigned to one that mix letters with digits or capitals; else 0."""
    real = ~value.rlike(r"@|://|[.].*[.]|(?i)example|xxxx|1234567|^[0-9a-f]{8}-[0-9a-f]{4}-")
    random = value.rlike("[0-9].*[0-9].*[0-9]") & value.rlike("[A-Za-z].*[A-Za-z]")
    mixed = (F.length(value) >= 6) & ~value.rlike(r"[/\\]") & (
        (value.rlike("[0-9]") & value.rlike("[A-Za-z]")) | value.rlike("[a-z][A-Z].*[A-Z][a-z]"))
    return F.when((value.rlike(PREFIXES) & (F.length(value) >= LEAST))
                  | (real & ((random & before.rlike(NAMES)) | (mixed & before.rlike(ASSIGNS)))),
                  1.0).otherwise(0.0)


def varied(found: DataFrame) -> DataFrame:
    """``found`` (value, before, after) and, from its presumed secrets, shorter
    ones, some without digits and some of a well-known kind, so that the forest
    also learns kinds that a sample lacks."""
    secrets = found.where(presumed_label(F.col("value"), F.col("before")) == 1)
    mixed = F.translate("value", "0123456789", "GHJKLMNPQR")
    key = F.concat(F.lit("AKIA"), F.upper(F.substring(mixed, 1, 16)))
    forms = [(F.substring("value", 1, 10), F.col("before")), (mixed, F.col("before")),
             (F.substring(mixed, 1, 12), F.col("before")), (F.lower(mixed), F.col("before")),
             (F.lower(F.substring(mixed, 1, 8)), F.col("before")),
             (F.concat(F.lower(F.substring(mixed, 1, 7)), F.lit("7")), F.col("before")),
             (F.concat(F.lower(F.substring(mixed, 3, 6)), F.lit("2x")), F.col("before")),
             (key, F.col("before")), (key, F.lit(""))]
    return found.unionByName(secrets.select(F.explode(F.array(*[
        F.struct(value.alias("value"), before.alias("before"), "after")
        for value, before in forms])).alias("c")).select("c.*"))


class SecretForest:
    """A trained forest and the dictionary its features use; without a forest
    (findings of one kind only) the presumed label decides."""

    def __init__(self, forest, dictionary: list[str]):
        self.forest, self.dictionary = forest, dictionary

    def judge(self, found: DataFrame) -> DataFrame:
        """Add ``probability`` of being a secret to findings."""
        if self.forest is None:
            return found.withColumn("probability", presumed_label(F.col("value"), F.col("before")))
        rows = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep") \
            .transform(described(found, self.dictionary))
        judged = self.forest.transform(rows)
        return judged.select(*found.columns,
                             vector_to_array("judged_share")[1].alias("probability"))


def common_words(docs: DataFrame, most: int = 500) -> list[str]:
    """The ``most`` frequent words of four letters or more."""
    words = docs.select(F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("w"))
    top = words.where(F.length("w") >= 4).groupBy("w").count() \
        .orderBy(F.desc("count"), "w").limit(most)
    return [r["w"] for r in top.collect()]


def train(docs: DataFrame, labelled: DataFrame | None = None, sample_docs: int = 20_000,
          trees: int = 30) -> SecretForest:
    """Forest from ``labelled`` findings (value, before, after, label 1.0 or 0.0).

    Without any, the findings of about ``sample_docs`` whole documents, picked
    by the hash of their id, are labelled by ``presumed_label``.  The
    dictionary comes from the same sample, which bounds the training.
    """
    shared_dir(docs.sparkSession)
    sample = bounded_sample(docs.select("doc_id", "text"), sample_docs)
    if labelled is None:
        found = sample.select(F.explode(candidates(F.col("text"))).alias("c")).select("c.*")
        labelled = varied(found.distinct().checkpoint()) \
            .withColumn("label", presumed_label(F.col("value"), F.col("before")))
    dictionary = common_words(sample)
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep") \
        .transform(described(labelled, dictionary)).select("features", "label").checkpoint()
    if rows.select("label").distinct().count() < 2:
        return SecretForest(None, dictionary)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=6, seed=7, labelCol="label",
                                    probabilityCol="judged_share", predictionCol="judged",
                                    rawPredictionCol="judged_votes").fit(rows)
    return SecretForest(forest, dictionary)


def find_secrets(docs: DataFrame, forest: SecretForest, least: float = 0.5) -> DataFrame:
    """Secrets in ``docs``, one row per finding: ``doc_id``, ``value``,
    ``before``, ``after`` and ``probability``.

    Null and empty texts have none; repeated rows and repeated values are
    each reported.  Other columns are neither used nor returned.
    """
    found = docs.select("doc_id", F.explode(candidates(F.col("text"))).alias("c")) \
        .select("doc_id", "c.*")
    return forest.judge(found).where(F.col("probability") >= least)


def without_secrets(docs: DataFrame, forest: SecretForest) -> DataFrame:
    """``docs`` with every secret replaced by MASK, all rows and columns kept;
    ``n_chars``, where there is one, follows the text.

    Findings and rows meet by a hash of the id, or of the text where the id is
    null; should two rows share it, each loses the secrets of both.
    """
    own, key = free_name(docs, "found_secrets"), free_name(docs, "secret_key")
    keyed = docs.withColumn(key, F.xxhash64(
        "doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))))
    secrets = find_secrets(keyed.select(F.col(key).alias("doc_id"), "text"), forest) \
        .groupBy(F.col("doc_id").alias(key)).agg(F.collect_set("value").alias(own))
    # Longest first, so that no secret is broken by one that it contains.
    longest_first = F.array_sort(F.col(own), lambda a, b: F.length(b) - F.length(a))
    # A short one may also be part of a harmless word, which stays.
    def alone(secret: Column) -> Column:
        quoted = F.replace(secret, F.lit(r"\E"), F.lit(r"\E\\E\Q"))
        return F.concat(F.lit(r"(?<![\p{L}\p{N}])\Q"), quoted, F.lit(r"\E(?![\p{L}\p{N}])"))

    masked = F.aggregate(longest_first, F.col("text"), lambda text, secret: F.when(
        F.length(secret) >= LEAST, F.replace(text, secret, F.lit(MASK)))
        .otherwise(F.regexp_replace(text, alone(secret), F.lit(MASK))))
    joined = keyed.join(secrets, key, "left") \
        .withColumn("text", F.when(F.col(own).isNull(), F.col("text")).otherwise(masked))
    if "n_chars" in docs.columns:
        joined = joined.withColumn("n_chars", F.when(F.col(own).isNull(), F.col("n_chars"))
                                   .otherwise(F.length("text").cast("bigint")))
    return joined.select(*docs.columns)
