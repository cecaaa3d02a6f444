"""Quality rules learned as a decision list over text statistics.

Sequential covering grows one rule at a time on two thirds of the labelled
documents: a conjunction of thresholds that singles out poor texts. The other
third prunes it, drops conditions that do not help there, and stops the search
when a rule is no longer precise. The rules become one ordered Spark
conditional expression, so judging the corpus is a plain column expression.

At most ``LABELLED`` labelled documents are used for learning (those with the
least hash of their id). Null and empty texts have no words and fail the base
rule; without labels, or with labels of one kind, the base rule decides alone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.native_words import covered, let, window_hashes
from ledgerlake.llm.tables import table

LABELLED = 6_000
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8
#: Least share of poor texts among those a rule rejects, on the pruning third.
PRECISION = 0.95
_SPACE = r"[\x20\x09-\x0D]+"
_THRESHOLDS = 40
_MOST_RULES = 12
_MOST_CONDITIONS = 3

#: What rules may test, per document.
FEATURES = {
    "n_words": "CAST(stats.n_words AS DOUBLE)",
    "word_length": "stats.word_chars / CAST(greatest(stats.n_words, 1) AS DOUBLE)",
    "symbol_share": "stats.n_symbols / CAST(greatest(stats.word_chars, 1) AS DOUBLE)",
    "dup_lines_per_word": "stats.n_dup_lines / CAST(greatest(stats.n_words, 1) AS DOUBLE)",
    "repeat_share": "stats.n_repeat_words / CAST(greatest(stats.n_words, 1) AS DOUBLE)",
}


def _repeated_words(words: Column) -> Column:
    """Words inside 8-word windows that the text holds twice or more."""
    def starts(s: Column) -> Column:
        same = lambda k, other: F.coalesce(F.get(s, k)["h"] == F.get(s, other)["h"], F.lit(False))
        repeated = F.filter(F.sequence(F.lit(0), F.size(s) - 1), lambda k: same(k, k - 1) | same(k, k + 1))
        return F.sort_array(F.transform(repeated, lambda k: F.get(s, k)["i"]))

    def count(h: Column) -> Column:
        ordered = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(
            let(ordered, lambda s: covered(starts(s), REPEAT_WINDOW)))
    return let(window_hashes(words, REPEAT_WINDOW), count)


def text_statistics(text: Column) -> Column:
    """A struct of whole-text counts: words, their characters, symbols, repeated lines and words."""
    def lines(t: Column) -> Column:
        return F.filter(F.split(t, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))

    def counts(t: Column) -> Column:
        return let(F.filter(F.split(t, _SPACE), lambda w: w != ""), lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            (F.length(t) - F.length(F.translate(t, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            let(lines(t), lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _repeated_words(w).cast("long").alias("n_repeat_words")))
    return let(F.coalesce(text, F.lit("")), counts)


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, row: dict) -> bool:
        return (row[self.feature] >= self.threshold) == self.above

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value >= self.threshold if self.above else value < self.threshold


Rule = tuple[Condition, ...]


def _caught(rule: Rule, rows: list[dict]) -> list[dict]:
    return [r for r in rows if all(c.holds(r) for c in rule)]


def _worth(rows: list[dict]) -> tuple[float, int]:
    """(smoothed share of poor texts, their number)."""
    poor = sum(r["poor"] for r in rows)
    return (poor + 0.5) / (len(rows) + 1), poor


def _best_condition(rows: list[dict]) -> Condition | None:
    """The threshold with the best precision, weighted by the poor texts it keeps."""
    best, choice = 0.0, None
    total = sum(r["poor"] for r in rows)
    base = _worth(rows)[0]
    for feature in FEATURES:
        ordered = sorted((r[feature], r["poor"]) for r in rows)
        poor_values = [v for v, poor in ordered if poor]
        cuts = {poor_values[len(poor_values) * k // _THRESHOLDS] for k in range(_THRESHOLDS)} if poor_values else set()
        cuts |= {ordered[len(ordered) * k // _THRESHOLDS][0] for k in range(_THRESHOLDS)}
        below = poor_below = 0
        for value, poor in ordered:
            if value in cuts:
                cuts.remove(value)
                for above, n, p in ((True, len(ordered) - below, total - poor_below), (False, below, poor_below)):
                    gain = p * ((p + 0.5) / (n + 1) - base)
                    if gain > best:
                        best, choice = gain, Condition(feature, above, value)
            below += 1
            poor_below += poor
    return choice


def learn_rules(rows: list[dict]) -> list[Rule]:
    """Ordered rejection rules from rows with the features, ``poor`` (0 or 1) and ``prune`` (bool)."""
    grow, prune = [r for r in rows if not r["prune"]], [r for r in rows if r["prune"]]
    rules: list[Rule] = []
    while len(rules) < _MOST_RULES and any(r["poor"] for r in grow):
        rule, left = (), grow
        while len(rule) < _MOST_CONDITIONS and _worth(left)[1] < len(left):
            condition = _best_condition(left)
            if condition is None:
                break
            rule, left = (*rule, condition), _caught((condition,), left)
        for condition in rule[::-1]:
            shorter = tuple(c for c in rule if c != condition)
            if shorter and _worth(_caught(shorter, prune)) >= _worth(_caught(rule, prune)):
                rule = shorter
        caught = _caught(rule, prune)
        if not rule or not caught or sum(r["poor"] for r in caught) < PRECISION * len(caught):
            break
        rules.append(rule)
        grow = [r for r in grow if not all(c.holds(r) for c in rule)]
        prune = [r for r in prune if not all(c.holds(r) for c in rule)]
    return rules


def labelled_statistics(docs: DataFrame, labels: DataFrame, most: int = LABELLED) -> list[dict]:
    """The features of at most ``most`` labelled documents."""
    chosen = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id")
              .agg(F.min("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "quality", text_statistics(F.col("text")).alias("stats"))
            .select("doc_id", "quality", *[F.expr(e).alias(f) for f, e in FEATURES.items()])
            .groupBy("doc_id").agg(F.min("quality").alias("quality"), *[F.min(f).alias(f) for f in FEATURES])
            .withColumn("prune", F.pmod(F.xxhash64(F.lit("prune"), "doc_id"), F.lit(3)) == 0)
            .orderBy("doc_id").collect())
    return [r.asDict() | {"poor": int(r.quality == 0)} for r in rows]


def judge(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """``docs`` with a column ``verdict`` (``stats``, ``base_failed``, ``kept``).

    Columns of ``docs`` named ``stats`` or ``verdict`` are left out.
    """
    failed = F.expr("stats.n_words < 20 OR 100 * stats.n_repeat_words > 30 * stats.n_words")
    kept = F.when(failed, False)
    for rule in rules:
        test = rule[0].column()
        for condition in rule[1:]:
            test = test & condition.column()
        kept = kept.when(test, False)
    columns = [c for c in docs.columns if c not in ("stats", "verdict")]
    return (docs.select(*columns, text_statistics(F.col("text")).alias("stats"))
            .select(*columns, F.struct("stats", failed.alias("base_failed"),
                                       kept.otherwise(True).alias("kept")).alias("verdict")))


def quality_verdicts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text statistics of every document and whether the learned rules keep it."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    rules = learn_rules(labelled_statistics(docs, table(spark, source_dir, "labels")))
    return judge(docs, rules).select("doc_id", "verdict.stats.*", "verdict.base_failed", "verdict.kept")
