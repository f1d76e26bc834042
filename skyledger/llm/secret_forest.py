"""Finding secrets in texts, with a random forest against false alarms.

Every long run of key-like characters with a digit is a candidate.  A forest
learned from findings that people or rules have labelled decides by the
candidate's length and changes of character class, by how much of it is made
of dictionary words, by its path and by the words around it.  Everything
runs as DataFrame expressions and MLlib models.
"""

from __future__ import annotations

from pyspark.ml import Model
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import settings
from skyledger.llm.samples import bounded_sample

#: Shortest candidate.
MIN_LENGTH = 12

#: Words in the dictionary: the most frequent ones of the corpus.
DICTIONARY_WORDS = 300

#: Most labelled findings that the forest learns from, for each label.
FINDINGS_PER_LABEL = 5000

TREES, DEPTH = 30, 6

#: Words that name a secret, and path parts that hold examples.
SECRET_WORDS = "token|key|secret|passw|pwd|credential|auth|bearer|private"
EXAMPLE_PATHS = "test|example|sample|mock|fixture|docs?/"

FEATURES = [
    "length", "digits", "capitals", "changes", "in_dictionary", "example_path", "path_depth",
    "named", "assigned", "quoted", "example_near",
]


def candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """One row per candidate in ``docs`` (``doc_id``, ``text`` and the
    ``path`` column): its ``place`` among the words, its ``value``, the word
    it stands in and up to two words before and one after."""
    words = docs.select("doc_id", F.col(path).alias("path"), F.split("text", r"\s+").alias("words"))
    placed = words.select("doc_id", "path", "words", F.posexplode("words").alias("place", "word"))
    near = lambda k: F.coalesce(F.get("words", F.col("place") + k), F.lit(""))
    long = placed.filter((F.length("word") >= MIN_LENGTH) & F.col("word").rlike("[0-9]"))
    return long.select(
        "doc_id", "path", "place", "word",
        F.concat_ws(" ", near(-2), near(-1)).alias("before"), near(1).alias("after"),
        F.explode(F.regexp_extract_all("word", F.lit(rf"[A-Za-z0-9+/_=-]{{{MIN_LENGTH},}}"), F.lit(0))).alias("value"),
    ).filter(F.col("value").rlike("[0-9]"))


def frequent_words(docs: DataFrame, count: int = DICTIONARY_WORDS) -> list[str]:
    """The dictionary: the most frequent words of three letters or more."""
    words = docs.select(F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word"))
    counts = words.filter(F.length("word") >= 3).groupBy("word").count()
    return [r.word for r in counts.orderBy(F.desc("count"), "word").limit(count).collect()]


def described(found: DataFrame, dictionary: list[str]) -> DataFrame:
    """Candidates with the forest's features added."""
    value, size = F.col("value"), F.length("value")
    share = lambda pattern: F.regexp_count(value, F.lit(pattern)) / size
    known = "|".join(sorted(dictionary, key=lambda w: (-len(w), w))) or "$^"
    yes = lambda test: F.coalesce(test.cast("double"), F.lit(0.0))
    around: Column = F.lower(F.concat_ws(" ", "before", "word"))
    return found.withColumns(
        {
            "length": size.cast("double"),
            "digits": share("[0-9]"),
            "capitals": share("[A-Z]"),
            "changes": share("(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])|(?<=[a-z])(?=[A-Z])"),
            "in_dictionary": 1 - F.length(F.regexp_replace(F.lower(value), known, "")) / size,
            "example_path": yes(F.lower("path").rlike(EXAMPLE_PATHS)),
            "path_depth": yes(F.regexp_count("path", F.lit("/"))),
            "named": yes(around.rlike(SECRET_WORDS)),
            "assigned": yes(F.concat_ws(" ", "before", "word").rlike(r"[:=]\s*[\"']?[A-Za-z0-9+/_=-]+\S*$")),
            "quoted": yes(F.col("word").rlike("[\"'][A-Za-z0-9+/_=-]+[\"']")),
            "example_near": yes(F.lower(F.concat_ws(" ", "before", "after")).rlike("example|sample|dummy|placeholder")),
        }
    )


def _assembled(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)


def labelled_by_name(found: DataFrame) -> DataFrame:
    """Candidates with ``is_secret`` by rule, where nobody has labelled any.

    A long value with letters that is assigned to the name of a secret is one
    (1), as in ``token = VALUE``, ``api_key=VALUE`` or ``"key": "VALUE"``.  A
    value without such a word near it is none (0).  The rest stays unlabelled."""
    around = F.lower(F.concat_ws(" ", "before", "word", "after"))
    ahead = F.call_function("substring_index", F.concat_ws(" ", "before", "word"), F.col("value"), F.lit(1))
    name = r"(token|key|secret|password|passwd|pwd)"
    assigned = F.lower(ahead).rlike(name + r"[\"']?\s*[:=]\s*[\"']?$") | F.lower("value").rlike("^[a-z_-]*" + name + "=.{12,}")
    sure = assigned & F.col("value").rlike("[A-Za-z]") & (F.length("value") >= 20)
    return found.withColumn("is_secret", F.when(sure, 1).when(~around.rlike(SECRET_WORDS), 0))


def learn_forest(labelled: DataFrame, dictionary: list[str], per_label: int = FINDINGS_PER_LABEL) -> Model | None:
    """Fit on at most about ``per_label`` findings with each ``is_secret`` (0
    or 1).  ``labelled`` has the columns of :func:`candidates` besides.  None
    if it lacks one of the labels."""
    rows = bounded_sample(labelled, "is_secret", per_label, key="value").checkpoint()
    if rows.select("is_secret").distinct().count() < 2:
        return None
    rows = _assembled(described(rows, dictionary)).withColumn("is_secret", F.col("is_secret").cast("double"))
    forest = RandomForestClassifier(
        labelCol="is_secret", featuresCol="features", numTrees=TREES, maxDepth=DEPTH, seed=3, subsamplingRate=0.8
    )
    return forest.fit(rows)


def scan_secrets(docs: DataFrame, labelled: DataFrame | None = None, path: str = "source") -> DataFrame:
    """Every candidate in ``docs`` with the forest's ``probability`` and
    whether it ``is_secret`` (0.5 or more).

    The forest learns from ``labelled``, or from the candidates themselves,
    labelled by :func:`labelled_by_name`.  Both are null if one of the labels
    is missing there.

    Values are given as ``value_sha256`` and ``length`` only, so the result
    holds no secret.  ``place`` counts the words before.  Null and empty texts
    have no candidates, a null path counts as an empty one, and repeated rows
    give repeated findings.  An empty table gives no rows."""
    settings.checkpoint_root(docs.sparkSession)
    # Texts are searched once; all steps from here on read the candidates.
    found = candidates(docs, path).checkpoint()
    dictionary = frequent_words(docs)
    forest = learn_forest(labelled_by_name(found) if labelled is None else labelled, dictionary)
    if forest is None:
        scored, probability = found, F.lit(None).cast("double")
    else:
        scored, probability = forest.transform(_assembled(described(found, dictionary))), vector_to_array("probability")[1]
    return scored.select(
        "doc_id", "place", F.length("value").alias("length"), F.sha2("value", 256).alias("value_sha256"),
        probability.alias("probability"), (probability >= 0.5).alias("is_secret"),
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value in ``documents`` that may be a secret, and how likely it is
    one.  A document without any has no row."""
    return scan_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet"))
