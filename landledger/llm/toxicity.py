"""Toxicity: gradient-boosted trees over a few dense features, with isotonic calibration.

The features are rates over the whole text: words of an insult list and of a list
learnt from the labels, the same words near a second-person pronoun or in
disguise ("1d10t", "st*pid"), capitals, punctuation and odd spellings.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from landledger.llm.labels import Fold, labelled_sample

#: Common insults of several languages.
INSULTS = """
idiot moron stupid dumb trash scum loser clown pathetic worthless disgusting filthy fool jerk imbecile
dummkopf trottel arschloch abschaum versager connard crétin abruti ordure minable imbécile estúpido basura escoria
""".split()
#: Pronouns for the person spoken to.
SECOND_PERSON = "you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta vous votre tú ti usted ustedes".split()
#: Signs that stand for a letter of the same look.
DISGUISES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i", "*": "", "-": "", "_": "", ".": ""}
NEAR_WORDS = 5
#: The model is fitted on at most so many labelled documents, picked by a hash of their id.
SAMPLE_DOCUMENTS = 12_000
LEARNT_STEMS = 100
#: Learnt stems have from so many to so many letters.
STEM_LETTERS = (3, 8)
THRESHOLD = 0.3
FOLD = Fold(parts=4, rest=2)

FEATURES = ["insults", "insult_rate", "learnt", "learnt_rate", "aimed_rate", "second_person_rate",
            "disguised_rate", "capital_rate", "shouted_rate", "punctuation_rate", "exclamation_rate", "odd_word_rate", "log_words"]
_FEATURES = pa.struct([(x, pa.float64()) for x in FEATURES])
#: Signs that part words, as white space does.
_WIDE_SEPARATORS = "«»“”„¿¡"
_SEPARATORS = bytes(ord(" ") if c in b",;:?\"'()[]{}<>|/\\" else c for c in range(256))
_EDGES = "!.*-_$%&#@~^+="
_DISGUISES = str.maketrans(DISGUISES)


def text_features(text: str | None, insults: WordList, learnt: WordList) -> list[float]:
    """The features of one text, in the order of FEATURES; a null counts as empty."""
    text = text or ""
    raw = text.encode()
    plain = raw.translate(_SEPARATORS).decode()
    for sign in _WIDE_SEPARATORS:
        plain = plain.replace(sign, " ")
    words = [w.strip(_EDGES) for w in plain.lower().split()]
    count, chars = max(1, len(words)), max(1, len(text))
    plain_insults = sum(map(insults.__getitem__, words))
    at = [k for k, w in enumerate(words) if learnt[w]]
    odd = [w for w in words if w and not w.isalpha() and not w.isdigit()]
    disguised = sum(learnt[w.translate(_DISGUISES)] for w in odd)
    pronouns = {k for k, w in enumerate(words) if w in _SECOND_PERSON}
    aimed = sum(any(j in pronouns for j in range(k - NEAR_WORDS, k + NEAR_WORDS + 1)) for k in at) if pronouns else 0
    return [plain_insults, plain_insults / count, len(at), len(at) / count, aimed / count, len(pronouns) / count,
            disguised / count, (len(raw) - len(raw.translate(None, _CAPITALS))) / chars, sum(map(str.isupper, plain.split())) / count,
            (len(raw) - len(raw.translate(None, _PUNCTUATION))) / chars, text.count("!") / chars, len(odd) / count,
            float(np.log1p(len(words)))]


_SECOND_PERSON = frozenset(SECOND_PERSON)
_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def featurizer(stems: list[str], insults: list[str] = INSULTS):
    """A function of a text column giving the struct of FEATURES; ``stems`` are those learnt from labels."""
    known, more = WordList(insults, []), WordList(insults, stems)

    def features(texts: pa.Array) -> pa.Array:
        rows = np.array([text_features(t.as_py(), known, more) for t in texts], np.float64).reshape(-1, len(FEATURES))
        return pa.StructArray.from_arrays([pa.array(x) for x in rows.T], fields=list(_FEATURES))

    return F.arrow_udf(features, "struct<" + ", ".join(f"{x}: double" for x in FEATURES) + ">")


def _stems(words: Column) -> Column:
    """The first STEM_LETTERS letters of each word, for each number that it has."""
    return F.flatten(F.transform(words, lambda w: F.transform(
        F.sequence(F.lit(STEM_LETTERS[0]), F.least(F.length(w), F.lit(STEM_LETTERS[1]))), lambda n: F.substring(w, 1, n))))


def learnt_stems(sample: DataFrame, count: int = LEARNT_STEMS) -> list[str]:
    """Beginnings of words that toxic documents of ``sample`` (doc_id, text, label) use and others hardly do.

    In toxic documents a stem counts once for each different word before it, so
    that passages which documents copy from each other don't pass for insults.
    Of stems that begin alike only the shortest is kept.
    """
    words = F.split(F.lower("text"), r"[^\p{L}]+")
    pairs = sample.where("label = 1").select("doc_id", words.alias("w")).select("doc_id", F.explode(F.arrays_zip(
        F.col("w").alias("word"), F.concat(F.array(F.lit("")), "w").alias("before"))).alias("pair")).select("doc_id", "pair.*").distinct()
    long_enough = F.length("word") >= STEM_LETTERS[0]
    contexts = (pairs.where(long_enough).select("doc_id", "before", F.explode(_stems(F.array("word"))).alias("stem"))
                .groupBy("stem").agg(F.countDistinct("before").alias("contexts"), F.countDistinct("doc_id").alias("documents"))
                .where("contexts >= 5"))
    clean = (sample.where("label = 0").select(F.explode(F.array_distinct(_stems(F.filter(words, lambda w: F.length(w) >= STEM_LETTERS[0])))).alias("stem"))
             .groupBy("stem").agg(F.count("*").alias("others")))
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    ratio = (F.col("documents") / sizes.get(1.0, 1)) / ((F.coalesce("others", F.lit(0)) + 0.5) / sizes.get(0.0, 1))
    found = contexts.join(clean, "stem", "left").where(ratio >= 20).orderBy(F.desc("contexts"), F.length("stem"), "stem")
    stems: list[str] = []
    for row in found.limit(20 * count).collect():
        if len(stems) < count and not row["stem"].startswith(tuple(stems)):
            stems.append(row["stem"])
    return stems


class WordList(dict):
    """Whether a word is among ``words`` or starts with one of ``stems``; remembers its answers."""

    def __init__(self, words: list[str], stems: list[str]):
        self._words, self._stems = frozenset(words), tuple(stems)

    def __missing__(self, word: str) -> bool:
        if len(self) > 200_000:
            self.clear()
        self[word] = found = word in self._words or word.startswith(self._stems)
        return found


@dataclass
class ToxicityModel:
    """The stems learnt, the trees, and the calibration of their output."""

    stems: list[str]
    trees: PipelineModel
    calibration: IsotonicRegressionModel

    def scored(self, docs: DataFrame, column: str) -> DataFrame:
        """Adds the chance that a document is toxic; the text is read whole."""
        features = docs.withColumn(column, featurizer(self.stems)("text"))
        features = features.withColumns({_own(x): F.col(column)[x] for x in FEATURES})
        return self._calibrated(features, column).drop(*map(_own, FEATURES))

    def _calibrated(self, features: DataFrame, column: str) -> DataFrame:
        made = self.calibration.transform(self.trees.transform(features).withColumn(_own("raw"), vector_to_array(_own("chance"))[1]))
        # Equal steps of the calibration keep the order that the trees give them.
        score = 0.99 * F.col(_own("calibrated")) + 0.01 * F.col(_own("raw"))
        return made.withColumn(column, score).drop(*map(_own, ("vector", "margins", "chance", "class", "raw", "calibrated")))


def _own(name: str) -> str:
    """A column name that the documents' own columns don't have."""
    return f"__toxicity_{name}"


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> ToxicityModel | None:
    """Fits trees on three quarters of the sample and their calibration on the rest.

    None if either part doesn't hold both classes of labels.toxic.
    """
    texts = labelled_sample(docs, labels, "toxic", FOLD, sample).persist()
    stems = learnt_stems(texts)
    rows = texts.select("doc_id", "label", featurizer(stems)("text").alias("f")).select(
        "label", (F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(4)) == 0).alias("apart"),
        *[F.col("f")[x].alias(_own(x)) for x in FEATURES]).persist()
    if rows.select("apart", "label").distinct().count() < 4:
        rows.unpersist()
        texts.unpersist()
        return None
    vector = VectorAssembler(inputCols=[_own(x) for x in FEATURES], outputCol=_own("vector"))
    trees = GBTClassifier(labelCol="label", featuresCol=_own("vector"), predictionCol=_own("class"), maxIter=20, maxDepth=3,
                          stepSize=0.3, seed=7).setRawPredictionCol(_own("margins")).setProbabilityCol(_own("chance"))
    model = Pipeline(stages=[vector, trees]).fit(rows.where("not apart"))
    raw = model.transform(rows.where("apart")).withColumn(_own("raw"), vector_to_array(_own("chance"))[1])
    isotonic = IsotonicRegression(labelCol="label", featuresCol=_own("raw"), predictionCol=_own("calibrated"))
    calibration = isotonic.fit(raw)
    rows.unpersist()
    texts.unpersist()
    return ToxicityModel(stems, model, calibration)


def scored(docs: DataFrame, labels: DataFrame, column: str) -> DataFrame:
    """``docs`` with a toxicity score from 0 to 1 in ``column``; all 0 if the labels can't train a model."""
    model = train(docs, labels)
    return docs.withColumn(column, F.lit(0.0)) if model is None else model.scored(docs, column)


def harmless_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier doesn't find toxic, with all their columns.

    A null text counts as empty. Every row is judged by its text alone, so repeated rows stay or go together.
    """
    return scored(docs, labels, _own("score")).where(F.col(_own("score")) < THRESHOLD).drop(_own("score"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's toxicity score, from a model that never saw the held-out labels."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = scored(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), "score")
    return found.select("doc_id", FOLD.holds_out(F.col("doc_id")).alias("held_out"), "score",
                        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
