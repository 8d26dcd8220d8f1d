"""Find secrets in documents: candidate strings, and a random forest that removes false positives.

A broad pattern finds candidates: key blocks, values that something is set to, and long strings
with digits or in capitals.  Most are not secrets.  A forest decides by length, changes between kinds of
characters, the share of the value that ordinary words cover, the path, and the words around it.
It is trained from labelled findings; `label_by_format` labels those whose form settles the matter,
and from these the forest learns to judge the others.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CANDIDATE = (
    r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----[^-]*(?:-----END [A-Z ]{0,30}PRIVATE KEY-----)?"
    r"|(?<=[=:][\"'\s]?|[=:] [\"'])[^\s\"'<>]{8,}"
    r"|(?<![A-Za-z0-9])(?=[A-Za-z+/_-]{0,64}[0-9]|[A-Z]{16})[A-Za-z0-9+/_-]{16,}={0,2}"
)
# Formats that issuers of credentials give their keys.
KEY_FORMAT = (
    r"^(?:-----BEGIN|(?:AKIA|ASIA)[0-9A-Z]{16}$|gh[opsur]_[A-Za-z0-9]{36}|github_pat_|glpat-|xox[abeprs]-|"
    r"sk_live_|sk-[A-Za-z0-9_-]{20}|AIza[0-9A-Za-z_-]{35}|eyJ[A-Za-z0-9_-]+\.eyJ|SG\.[A-Za-z0-9_-]{22}\.)"
)
SECRET_NAME = r"(?i)(?:password|passwd|pwd|passphrase|secret|token|api_?-?key|access_?-?key|credentials?|auth)[\"']?\s*[=:]\s*[\"']?$"
# Numbers, dates, identifiers, addresses and stand-ins.
HARMLESS = (
    r"(?i)^[0-9.,:/+_-]+$|^[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}$|^(?:https?:)?//|^[a-z]+[.,;:!?]*$|"
    r"example|changeme|placeholder|your[_-]|dummy|^x+$|\*{3}|\$\{|^[^@\s]+@[^@\s]+\.[a-z]+$"
)
CONTEXT = 48
DICTIONARY_WORDS = 2000
TRAINING_FINDINGS = 20_000
TREES = 20
NUMBERS = ["length", "changes", "digits", "upper", "covered", "set_to", "key_format"]


def candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """Candidate strings with their surroundings: `doc_id, text_key, nth, value, before, after, path`.

    `nth` counts the candidates of a document from 0; `text_key` is a hash of its text.
    """
    return (
        docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.col(path).cast("string").alias("path"), F.split("text", CANDIDATE, -1).alias("around"),
                    F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("values"))
        .where(F.size("values") > 0)
        .select("doc_id", "text_key", "path", "around", F.posexplode("values").alias("nth", "value"))
        .select("doc_id", "text_key", "nth", "value", "path", F.expr(f"right(around[nth], {CONTEXT})").alias("before"),
                F.expr(f"left(around[nth + 1], {CONTEXT})").alias("after"))
    )


def dictionary(docs: DataFrame, words: int = DICTIONARY_WORDS) -> list[str]:
    """About the commonest words of all documents, at most `words`, from a sketch of fixed size."""
    found = docs.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\b[a-z]{3,12}\b"), F.lit(0))).alias("word"))
    top = found.agg(F.expr(f"approx_top_k(word, {words}, {10 * words})").alias("top")).first().top
    return sorted(x.item for x in top or [])


def label_by_format(found: DataFrame) -> DataFrame:
    """Adds `label`: 1 for known key formats and values set to a secret's name, 0 for harmless forms, else null."""
    harmless = F.col("value").rlike(HARMLESS)
    known, named = F.col("value").rlike(KEY_FORMAT), F.col("before").rlike(SECRET_NAME)
    return found.withColumn("label", F.when(known, 1.0).when(harmless, 0.0).when(named, 1.0))


def _share(pattern: str) -> Column:
    return 1 - F.length(F.regexp_replace("value", pattern, "")) / F.length("value")


def describe(found: DataFrame, words: list[str]) -> DataFrame:
    """Adds the forest's inputs: numbers of the value, and lists of words around it and in its path."""
    kinds = F.col("value")
    for kind, pattern in (("a", "[a-z]"), ("A", "[A-Z]"), ("0", "[0-9]"), ("-", "[^aA0]")):
        kinds = F.regexp_replace(kinds, pattern, kind)
    letters = F.filter(F.split(F.lower("value"), "[^a-z]+"), lambda w: F.length(w) >= 3)
    known = F.array(*map(F.lit, words)) if words else F.array().cast("array<string>")
    covered = F.aggregate(letters, F.lit(0), lambda n, w: n + F.when(F.array_contains(known, w), F.length(w)).otherwise(0))
    near = F.split(F.lower(F.regexp_replace(F.concat_ws(" ", F.expr("right(before, 24)"), F.lit("|"), F.expr("left(after, 24)")), "[0-9]+", "0")), r"[^a-z0|]+")
    return found.select(
        "*", F.length("value").cast("double").alias("length"),
        ((F.length(F.regexp_replace(kinds, r"(.)\1+", "$1")) - 1) / F.length("value")).alias("changes"),
        _share("[0-9]").alias("digits"), _share("[A-Z]").alias("upper"), (covered / F.length("value")).alias("covered"),
        F.col("before").rlike(r"[=:]\s*[\"']?$").cast("double").alias("set_to"),
        F.col("value").rlike(KEY_FORMAT).cast("double").alias("key_format"), near.alias("near"),
        F.split(F.lower(F.coalesce("path", F.lit(""))), "[^a-z]+").alias("path_words"),
    )


def train(labelled: DataFrame, findings: int = TRAINING_FINDINGS) -> PipelineModel | None:
    """Fit the forest on up to `findings` labelled findings of each label; None if one label is missing.

    `labelled` has the columns of `describe` and `label` (1 secret, 0 not, null unknown).  The
    findings are chosen by a hash of their values.
    """
    chosen = [labelled.where(F.col("label") == y).orderBy(F.xxhash64("value", "before")).limit(findings) for y in (0.0, 1.0)]
    sample = chosen[0].unionByName(chosen[1]).select(*NUMBERS, "near", "path_words", "label").cache()
    if sample.select("label").distinct().count() < 2:
        return None
    stages = [
        HashingTF(inputCol="near", outputCol="near_counts", numFeatures=64, binary=True),
        HashingTF(inputCol="path_words", outputCol="path_counts", numFeatures=16, binary=True),
        VectorAssembler(inputCols=[*NUMBERS, "near_counts", "path_counts"], outputCol="features"),
        RandomForestClassifier(numTrees=TREES, maxDepth=6, seed=1, featureSubsetStrategy="onethird"),
    ]
    model = Pipeline(stages=stages).fit(sample)
    sample.unpersist()
    return model


def scan_secrets(docs: DataFrame, path: str = "source", labelled: DataFrame | None = None) -> DataFrame:
    """Secrets found in the documents: `doc_id, text_key, nth, value, before, after, path, probability`.

    `docs` has `doc_id, text` and the column named by `path`; other columns are ignored.
    `labelled` has `value, before, after, path, label`; without it, candidates of the same documents
    are labelled by their format.  Every candidate with a probability of one half or more is
    returned, repeated rows with theirs.  Null and empty texts have no candidates.  Where the
    labels are all alike, labels by format decide, and unknown candidates count as secrets.
    """
    words = dictionary(docs)
    found = describe(label_by_format(candidates(docs, path)), words)
    model = train(describe(labelled, words) if labelled is not None else found)
    if model:
        scored = model.transform(found).withColumn("probability", vector_to_array("probability")[1])
    else:
        scored = found.withColumn("probability", F.coalesce("label", F.lit(0.5)))
    return scored.where("probability >= 0.5").select(
        "doc_id", "text_key", "nth", "value", "before", "after", "path", "probability")


def redact(docs: DataFrame, mark: str = "<secret>", path: str = "source") -> DataFrame:
    """The documents with every secret in their texts replaced by `mark`; all columns and rows stay."""
    secrets = scan_secrets(docs, path).groupBy(F.col("text_key").alias("_key")).agg(F.collect_set("value").alias("_secrets"))
    longest_first = F.array_sort("_secrets", lambda a, b: F.length(b) - F.length(a))
    text = F.aggregate(longest_first, F.col("text"), lambda t, s: F.replace(t, s, F.lit(mark)))
    marked = docs.withColumn("_key", F.xxhash64("text")).join(secrets, "_key", "left")
    return marked.withColumn("text", F.when(F.col("_secrets").isNull(), F.col("text")).otherwise(text)).select(docs.columns)
