"""Score texts for toxicity with boosted trees over a few dense features.

The lexicon is learned from labelled texts: words, and beginnings of words for
languages that inflect, that toxic texts use far more often than others. The
features say how dense such words are, how often one stands near a second
person, and how the text shouts or disguises its words. Gradient-boosted trees
weigh them, and isotonic regression turns their score into a probability.
The lexicon, the trees and the calibration each learn from texts of their own.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.storage import stored

MAX_LABELLED = 12_000  # labelled texts to learn from
LEXICON_SIZE = 5_000
STEMS = (4, 5, 6)  # letters of a word's beginning that may be a lexicon entry
NEAR = 5  # words between a lexicon word and a second person
FEATURES = ["strong", "strongest", "mild", "near_you", "capitals", "marks", "disguised", "shouting"]

# Second-person words in English, French, German and Spanish.
SECOND_PERSON = frozenset("you your yours yourself u tu te toi ton ta tes vous votre vos du dich dir dein deine ihr euch "
                          "ti tuyo usted ustedes vosotros os".split())
# Signs put in place of letters.
DISGUISES = str.maketrans("013457@$!", "oleastasi")
PLAIN = re.compile(r"[^\W\d_]+")


def bare_word(word: str) -> str:
    """Lower-case letters of a word, with disguised ones restored and marks around it dropped."""
    core = word.lower().strip(".,;:!?\"'()[]*#%&|-")
    if core.isalpha():
        return core
    return "".join(PLAIN.findall(core.translate(DISGUISES))) if PLAIN.search(core) else ""


def entries_of(word: str) -> list[str]:
    """What the lexicon may hold of a word: the word, and its beginnings with a hyphen."""
    return [word, *(word[:n] + "-" for n in STEMS if len(word) > n)] if word else []


def text_features(text: str | None, lexicon: dict[str, float], memory: dict[str, float]) -> list[float]:
    """The values of FEATURES for a text; all 0 for one without words."""
    words = (text or "").split()
    n = len(words)
    if not n:
        return [0.0] * len(FEATURES)
    weights = []
    for w in words:
        weight = memory.get(w)
        if weight is None:
            if len(memory) > 500_000:
                memory.clear()
            weight = memory[w] = max((lexicon.get(e, 0.0) for e in entries_of(bare_word(w))), default=0.0)
        weights.append(weight)
    hits = [k for k, x in enumerate(weights) if x > 0]
    strong = [k for k in hits if weights[k] >= 3]
    near = sum(any(w.lower() in SECOND_PERSON for w in words[max(0, k - NEAR):k + NEAR + 1]) for k in strong)
    letters = sum(map(len, words))
    disguised = sum(not w.isalpha() and any(c.isalpha() for c in w) and any(c in "013457@$!" for c in w[1:-1])
                    for w in words)
    return [len(strong) / n, max(weights), sum(weights[k] for k in hits) / n, near / n,
            sum(map(str.isupper, text)) / letters, sum(map(text.count, "!?*#%&$")) / letters, disguised / n,
            sum(w.isupper() and len(w) > 2 for w in words) / n]


def with_features(docs: DataFrame, lexicon: dict[str, float], keep: list[str]) -> DataFrame:
    """Columns ``keep`` of ``docs`` and ``features``."""
    @F.pandas_udf("array<double>")
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        memory: dict[str, float] = {}
        for texts in batches:
            yield texts.map(lambda t: text_features(t, lexicon, memory))

    values = docs.select(*keep, features("text").alias("f"))
    values = values.select(*keep, *[F.col("f")[k].alias(f"__{name}") for k, name in enumerate(FEATURES)])
    return VectorAssembler(inputCols=[f"__{name}" for name in FEATURES], outputCol="features").transform(
        values).select(*keep, "features")


def learn_lexicon(labelled: DataFrame) -> dict[str, float]:
    """Log-odds of the entries that tell toxic from other texts best, by the texts that hold them."""
    @F.pandas_udf("array<string>")
    def entries(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: list({e for w in set((t or "").split()) for e in entries_of(bare_word(w))}))

    sizes = dict(labelled.groupBy("label").count().collect())
    toxic, other = sizes.get(1.0, 0), sizes.get(0.0, 0)
    least = max(2, toxic // 200)
    count = (labelled.select("label", F.explode(entries("text")).alias("entry")).groupBy("entry")
             .agg(F.sum("label").alias("t"), F.sum(1 - F.col("label")).alias("o")))
    odds = F.log((F.col("t") + 0.5) / (toxic + 1)) - F.log((F.col("o") + 0.5) / (other + 1))
    best = (count.filter(F.col("t") >= least).withColumn("odds", odds).filter(F.col("odds") > math.log(4))
            .orderBy(F.desc(F.col("odds") * F.sqrt("t")), "entry").limit(LEXICON_SIZE))
    return {r["entry"]: r["odds"] for r in best.collect()}


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted scorer; without trees it gives every text the share of toxic texts among the labelled."""

    lexicon: dict[str, float]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    share: float

    def score(self, docs: DataFrame, keep: list[str], name: str = "score") -> DataFrame:
        """Columns ``keep`` of ``docs`` and their score as ``name``, from 0 to 1, judged on the whole text alone.

        A kept column of that name is replaced; others may have any name. An empty table stays empty.
        """
        keep = [c for c in keep if c != name]
        if self.trees is None:
            return docs.select(*keep, F.lit(self.share).alias(name))
        rows = docs.select(F.struct(*keep).alias("kept"), "text")
        scored = _raw_scores(self.trees, with_features(rows, self.lexicon, ["kept"]), ["kept"])
        # A hundredth of the tree score keeps texts in order where the calibration is flat.
        return self.calibration.transform(scored).select(
            "kept.*", (0.99 * F.least(F.greatest("prediction", F.lit(0.0)), F.lit(1.0)) + 0.01 * F.col("raw")).alias(name))


def _raw_scores(trees: GBTClassificationModel, values: DataFrame, keep: list[str]) -> DataFrame:
    return trees.transform(values).select(*keep, vector_to_array("probability")[1].alias("raw"))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Fit on at most ``max_labelled`` labelled texts, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; others are left out).
    """
    chosen = (labels.filter("toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("double").alias("label"),
                                                      F.xxhash64("doc_id").alias("draw"))
              .orderBy("draw", "doc_id").limit(max_labelled))
    texts = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "labelled-texts")
    part = F.pmod("draw", F.lit(10))
    found = {r["label"]: r["n"] for r in texts.filter(part >= 4).groupBy("label").agg(F.count("*").alias("n")).collect()}
    share = found.get(1.0, 0) / max(1, sum(found.values()))
    if len(found) < 2:
        return ToxicityModel({}, None, None, share)
    lexicon = learn_lexicon(texts.filter(part < 4))
    values = stored(with_features(texts, lexicon, ["label", "draw"]), "labelled-features")
    trees = GBTClassifier(maxIter=15, maxDepth=3, stepSize=0.3, seed=7, minInstancesPerNode=5).fit(
        values.filter(part.between(4, 7)))
    calibration = IsotonicRegression(featuresCol="raw").fit(_raw_scores(trees, values.filter(part >= 8), ["label"]))
    return ToxicityModel(lexicon, trees, calibration, share)
