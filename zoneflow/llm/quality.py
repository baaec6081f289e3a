"""Document quality by a sparse ensemble of rules read off decision trees.

Shallow trees are grown on text statistics. Every path from a root becomes a
conjunctive rule, a lasso logistic fit keeps the few rules that matter, and
those become one Spark column expression, so scoring runs without a model.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zoneflow.llm.statistics import text_statistics
from zoneflow.llm.tables import sample_of, stored

FIT_PARTITIONS = 2  # the sample is a few megabytes of numbers, which every step of a fit reads again
Rule = tuple[tuple[str, bool, float], ...]  # (statistic, at most?, threshold), all of which must hold


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; with no rule, every document scores by the intercept alone."""

    intercept: float
    rules: tuple[tuple[Rule, float], ...]

    def score(self, statistics: dict[str, Column] | None = None) -> Column:
        """The probability of good quality, from columns named after the statistics unless others are given."""
        column = lambda name: statistics[name] if statistics else F.col(name)
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            total = total + F.when(_holds(rule, column), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def _holds(rule: Rule, column) -> Column:
    return reduce(and_, (column(name) <= at if below else column(name) > at for name, below, at in rule))


def _paths(node, names: list[str], path: Rule = ()) -> list[Rule]:
    """The rule of every node below ``node``, a node of a fitted tree."""
    found = [path] if path else []
    if node.subtreeDepth() > 0:
        name, at = names[node.split().featureIndex()], node.split().threshold()
        found += _paths(node.leftChild(), names, (*path, (name, True, at)))
        found += _paths(node.rightChild(), names, (*path, (name, False, at)))
    return found


def fit_rules(labelled: DataFrame, max_rows: int = 20_000, trees: int = 20, depth: int = 3, lasso: float = 0.002) -> RuleEnsemble:
    """Fit on rows with ``doc_id``, ``text`` and a 0/1 ``label``.

    At most about ``max_rows`` rows, chosen by a hash of their id, are used; rows
    without a label are not. With one label only, its share is the score of all.
    """
    labelled = labelled.where("label IS NOT NULL")
    statistics = text_statistics(F.col("text"))
    names = list(statistics)
    rows = stored(
        sample_of(labelled, "doc_id", max_rows).select(F.col("label").cast("double").alias("label"), *(c.alias(n) for n, c in statistics.items())),
        "quality-sample",
    ).coalesce(FIT_PARTITIONS)
    mean = rows.agg(F.avg("label")).first()[0]
    if mean in (None, 0.0, 1.0):
        return RuleEnsemble({None: 0.0, 0.0: -10.0, 1.0: 10.0}[mean], ())
    table = VectorAssembler(inputCols=names, outputCol="features").transform(rows)
    forest = RandomForestClassifier(labelCol="label", numTrees=trees, maxDepth=depth, seed=7).fit(table)
    rules = sorted({rule for tree in forest.trees for rule in _paths(tree._call_java("rootNode"), names)})
    if not rules:
        return RuleEnsemble(float(LogisticRegression(labelCol="label").fit(table).intercept), ())
    held = rows.select("label", F.array(*(_holds(r, F.col).cast("double") for r in rules)).alias("held"))
    # Rows that hold the same rules count as one row with their number as its weight; written, so that no step evaluates the rules again.
    weighted = stored(held.groupBy("label", "held").agg(F.count("*").cast("double").alias("weight")), "quality-rules").coalesce(FIT_PARTITIONS)
    lasso_fit = LogisticRegression(labelCol="label", weightCol="weight", regParam=lasso, elasticNetParam=1.0)
    fit = lasso_fit.fit(weighted.select("label", "weight", array_to_vector("held").alias("features")))
    weights = zip(rules, map(float, fit.coefficients))
    return RuleEnsemble(float(fit.intercept), tuple((r, w) for r, w in weights if w))


def score_quality(docs: DataFrame, rules: RuleEnsemble) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1: the likelihood of good quality.

    NULL and empty texts are scored by the same rules, with all statistics 0.
    Every row and column stays; an earlier column ``score`` is replaced.
    """
    statistics = text_statistics(F.col("text"))
    prefixed = {name: f"_stat_{name}" for name in statistics}
    wide = docs.drop("score").withColumns({prefixed[n]: c for n, c in statistics.items()})
    return wide.withColumn("score", rules.score({n: F.col(c) for n, c in prefixed.items()})).drop(*prefixed.values())
