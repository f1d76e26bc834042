"""Language identification in two steps: family, then language.

A text becomes its distribution of letter trigrams.  A linear classifier
picks the language family.  Inside a family, one linear support vector
machine per pair of languages separates those that are easily mixed up.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.llm.batches import send_texts_in_small_batches
from skyledger.llm.samples import bounded_sample, held_out

#: Families by ISO 639-1 code.  A language not listed is a family of its own.
FAMILIES = {
    "germanic": ("da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
    "uralic": ("et", "fi", "hu"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa"),
    "semitic": ("ar", "he", "mt"),
}

#: Most texts that each language is learned from.
TEXTS_PER_LANGUAGE = 400

#: Trigrams are counted in so many buckets.
BUCKETS = 4096

UNDETERMINED = "und"

#: A text fits a language if it is likelier there than in evenly spread
#: trigrams.  Held-out texts reach 0.6 and more, other languages -0.6 and less.
MIN_FIT = 0.0

#: A short text's fit may be this far off, over the square root of its distinct
#: trigrams.  It goes only if it does not fit even so.
FIT_ERROR = 5.5

#: Lower-case letters and the bytes of other characters stay; the rest is space.
_LETTERS = np.array([b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256)], np.uint8)


def trigram_profile(text: str) -> np.ndarray:
    """Square roots of the text's trigram shares; its length is 1."""
    raw = _LETTERS[np.frombuffer(f"  {text.lower()}  ".encode("utf-8", "replace"), np.uint8)]
    raw = raw[np.append(True, (raw[1:] != 32) | (raw[:-1] != 32))].astype(np.uint32)
    if len(raw) < 3:
        return np.zeros(BUCKETS, np.float32)
    code = (raw[:-2] * 65536 + raw[1:-1] * 256 + raw[2:]) * np.uint32(2654435761) >> np.uint32(20)
    return np.sqrt(np.bincount(code, minlength=BUCKETS) / len(code)).astype(np.float32)


def linear_svm(x: np.ndarray, positive: np.ndarray, penalty: float = 1e-3, steps: int = 120) -> np.ndarray:
    """Weights and bias that minimise the squared hinge loss with both
    classes weighted alike, by accelerated gradient descent."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    y = np.where(positive, 1, -1).astype(np.float32)
    share = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum())).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    rate = 1 / (4 + penalty)  # rows have squared length 2
    for k in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - rate * (penalty * ahead - 2 * x.T @ (share * slack * y))
        ahead, w = new + k / (k + 3) * (new - w), new
    return w


class LanguageModel:
    """Two steps of linear classifiers over trigram profiles."""

    def __init__(self, profiles: np.ndarray, languages: list[str]):
        family = {code: name for name, codes in FAMILIES.items() for code in codes}
        own = np.array(languages)
        families = np.array([family.get(x, x) for x in languages])
        self.families = sorted(set(families))
        self.members = {f: sorted(set(own[families == f])) for f in self.families}
        weights = [linear_svm(profiles, families == f) for f in self.families]
        self.pairs = {}
        for f in self.families:
            for a, b in combinations(self.members[f], 2):
                among = (own == a) | (own == b)
                self.pairs[a, b] = len(weights)
                weights.append(linear_svm(profiles[among], own[among] == a))
        self.weights = np.array(weights, np.float32).T
        # A tenth is spread evenly, for trigrams that the sample lacks.
        self.gains = {x: np.log(0.9 * BUCKETS * (profiles[own == x] ** 2).mean(0) + 0.1) for x in sorted(set(own))}

    def predict(self, profiles: np.ndarray) -> tuple[list[str], np.ndarray]:
        """The language of each profile and how sure both steps are, 0 to 1."""
        margins = profiles @ self.weights[:-1] + self.weights[-1]
        sure = lambda margin: 1 / (1 + np.exp(-4 * np.clip(margin, -20, 20)))
        found, scores = [], np.empty(len(profiles))
        for k, row in enumerate(margins):
            best = int(row[: len(self.families)].argmax())
            members = self.members[self.families[best]]
            votes = dict.fromkeys(members, 0.0)
            for (a, b), at in self.pairs.items():
                if a in votes:
                    votes[a] += row[at]
                    votes[b] -= row[at]
            language = max(members, key=votes.get)
            found.append(language)
            scores[k] = sure(row[best]) * sure(votes[language] if len(members) > 1 else 20)
        return found, scores

    def fit(self, profiles: np.ndarray, languages: list[str]) -> np.ndarray:
        """How much likelier each text's trigrams are in its language than
        spread evenly, at best: the mean logarithm, and what it may be off by."""
        mean = np.array([row**2 @ self.gains[x] for row, x in zip(profiles, languages)])
        return mean + FIT_ERROR / np.sqrt(np.maximum(np.count_nonzero(profiles, axis=1), 1))


def learn_languages(docs: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel | None:
    """Fit on at most about ``per_language`` rows of each ``lang``.

    Uses ``text`` and ``lang`` alone, from rows that are not held out.  None
    if no row has both."""
    send_texts_in_small_batches(docs.sparkSession)
    known = docs.select("doc_id", "text", "lang").filter(~held_out() & F.col("text").rlike(r"\p{L}"))

    def profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [trigram_profile(t.as_py()).astype(np.float16).tobytes() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(rows, pa.binary())], ["lang", "profile"])

    sample = bounded_sample(known, "lang", per_language).mapInArrow(profiles, "lang string, profile binary")
    rows = sorted((r.lang, bytes(r.profile)) for r in sample.collect())
    if not rows:
        return None
    return LanguageModel(np.array([np.frombuffer(p, np.float16) for _, p in rows], np.float32), [x for x, _ in rows])


def identify_languages(docs: DataFrame, model: LanguageModel | None, min_fit: float | None = None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` added.

    ``und`` and 0 where the text is null or has no letter, and everywhere if
    there is no model.  With ``min_fit``, also where the text fits its nearest
    language less than that, as one in a language unknown to the model does;
    texts too short to judge are kept.  Columns of these names are replaced;
    repeated rows get the same answer."""
    send_texts_in_small_batches(docs.sparkSession)
    kept = docs.select(*[c for c in docs.columns if c not in ("lang_pred", "score")])
    schema = StructType(list(kept.schema.fields)).add("lang_pred", "string").add("score", "double")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for low in range(0, whole.num_rows, 1000):
                batch = whole.slice(low, 1000)
                texts = batch.column("text").to_pylist()
                found, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
                able = [k for k, t in enumerate(texts) if model and t and any(map(str.isalpha, t))]
                if able:
                    profiles = np.array([trigram_profile(texts[k]) for k in able])
                    names, sure = model.predict(profiles)
                    fits = np.full(len(able), True) if min_fit is None else model.fit(profiles, names) >= min_fit
                    scores[able] = np.where(fits, sure, 0)
                    for k, name, fit in zip(able, names, fits):
                        found[k] = name if fit else UNDETERMINED
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(found, pa.string()), pa.array(scores)], schema.names
                )

    return kept.mapInArrow(predict, schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document; ``held_out`` marks those
    that the model did not learn from."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = learn_languages(docs)
    texts = docs.select("doc_id", held_out().alias("held_out"), "text")
    return identify_languages(texts, model).drop("text")
