"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document. The ledger keeps the measurements
and one bit per failed rule, so a policy (a named set of rules) is a bitwise
test, and changing a policy or asking what one rule removes never reads a text
again.

Words are runs of characters other than space and tab..carriage return.
Defined results: a NULL text has no words and fails the length rule; repeated
rows are judged one by one; an empty table gives an empty ledger. Of the
input only doc_id and text are read, so other columns cannot clash.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
WORD_BREAK = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Rule:
    """``fails`` is a SQL condition over the measurements."""

    name: str
    fails: str


#: A rule's place in this list is its bit; append new rules at the end.
RULES = (
    Rule("few_words", "n_words < 50"),
    Rule("repeated_windows", "100 * n_repeat_words > 50 * n_words"),
    Rule("many_symbols", "10 * n_symbols > 3 * n_words"),
    Rule("many_exclamations", "n_exclamations > 0.3 * n_words"),
    Rule("mostly_capitals", "n_capitals > 0.5 * word_chars"),
    Rule("repeated_lines", "2 * n_dup_lines > n_lines AND n_lines >= 4"),
    Rule("odd_word_length", "word_chars > 40 * n_words OR word_chars < 2 * n_words"),
)

#: Named rule sets. A published policy never changes; a new one gets a new name.
POLICIES = {
    "base-1": ("few_words", "repeated_windows"),
    "standard-1": tuple(r.name for r in RULES),
}


def _bind(value: Column, body) -> Column:
    """``body`` of a value that is computed once, also where a lambda uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_window_words(words: Column) -> Column:
    """Words inside 3-word windows that occur at least twice in the text.

    Equal windows become neighbours when sorted by (hash, place); the places
    found so are sorted and their 3-word spans united.
    """
    def windows(h: Column) -> Column:
        return F.transform(F.slice(h, F.lit(1), F.size(h) - 2), lambda x, i: F.xxhash64(
            x, F.get(h, i + 1), F.get(h, i + 2)))

    def covered(w: Column) -> Column:
        placed = F.sort_array(F.transform(w, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        places = _bind(placed, lambda z: F.sort_array(F.transform(
            F.filter(z, lambda x, i: (x["h"] == F.get(z, i - 1)["h"]) | (x["h"] == F.get(z, i + 1)["h"])),
            lambda x: x["i"])))
        start = F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("n"))
        return F.aggregate(places, start, lambda a, p: F.struct(
            p.alias("last"), (a["n"] + F.least(F.lit(3), p - a["last"])).alias("n")), lambda a: a["n"])

    hashed = F.transform(words, lambda w: F.xxhash64(w))
    found = _bind(hashed, lambda h: _bind(windows(h), lambda w: F.when(
        F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(F.lit(0).cast("long"))))
    return F.when(F.size(words) >= 4, found).otherwise(F.lit(0).cast("long"))


def measure(docs: DataFrame) -> DataFrame:
    """doc_id and the measurements that the rules use, one row per document."""
    text = F.coalesce("text", F.lit(""))
    without = lambda chars: F.translate(text, chars, "")
    words = F.filter(F.split(text, WORD_BREAK), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: F.translate(x, SPACES, "") != "")
    m = _bind(F.struct(words.alias("w"), lines.alias("l")), lambda x: F.struct(
        F.size(x["w"]).cast("long").alias("n_words"),
        _repeated_window_words(x["w"]).alias("n_repeat_words"),
        F.size(x["l"]).cast("long").alias("n_lines"),
        (F.size(x["l"]) - F.size(F.array_distinct(x["l"]))).cast("long").alias("n_dup_lines")))
    chars = F.length(text)
    return (docs.select(
        "doc_id", m.alias("m"),
        F.length(without(SPACES)).cast("long").alias("word_chars"),
        (chars - F.length(without(SYMBOLS))).cast("long").alias("n_symbols"),
        (chars - F.length(without("!"))).cast("long").alias("n_exclamations"),
        (chars - F.length(F.regexp_replace(text, r"\p{Lu}+", ""))).cast("long").alias("n_capitals"))
        .select("doc_id", "m.*", "word_chars", "n_symbols", "n_exclamations", "n_capitals"))


def rule_ledger(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The measurements and ``failures``, with bit i set where rule i fails."""
    bits = [F.when(F.expr(r.fails), F.lit(1 << i)).otherwise(F.lit(0)).cast("long")
            for i, r in enumerate(rules)]
    failures = bits[0]
    for b in bits[1:]:
        failures = failures.bitwiseOR(b)
    return measure(docs).withColumn("failures", failures)


def policy_mask(policy: str, rules: tuple[Rule, ...] = RULES) -> int:
    return sum(1 << i for i, r in enumerate(rules) if r.name in POLICIES[policy])


def fails_policy(policy: str) -> Column:
    """Whether a ledger row fails any rule of the policy."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(policy)).cast("long")) != 0


def ablation(ledger: DataFrame, policy: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(rule, n_failed, n_only): documents that fail each rule of the policy,
    and those it alone removes, which dropping the rule would bring back."""
    mask = policy_mask(policy, rules)
    sets = (ledger.groupBy(F.col("failures").bitwiseAND(F.lit(mask).cast("long")).alias("failed"))
            .agg(F.count(F.lit(1)).alias("n")))
    named = F.explode(F.array(*[
        F.struct(F.lit(r.name).alias("rule"), F.lit(1 << i).cast("long").alias("bit"))
        for i, r in enumerate(rules) if mask >> i & 1]))
    hit = F.col("failed").bitwiseAND(F.col("r.bit")) != 0
    return (sets.withColumn("r", named).groupBy("r.rule")
            .agg(F.sum(F.when(hit, F.col("n")).otherwise(0)).alias("n_failed"),
                 F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_only")))
