"""URL filtering with allow/block rules and a gradient-boosted tree classifier as a fallback."""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from roadstead.frames import with_columns, union_by_name, summarize
from roadstead.llm.sampling import bounded_sample
from roadstead.operators.joins import LookupTable
from roadstead.runtime import materialize

RULES_SCHEMA = "host string, path string, verdict string"

_CHARACTER_FREQUENCIES = (
    "transform(array_distinct(regexp_extract_all(url, '(?s).', 0)), "
    "symbol -> 1 - length(replace(url, symbol)) / length(url))"
)
LEXICAL_FEATURES = {
    "length": "length(url)",
    "host_length": "length(host)",
    "host_depth": "regexp_count(host, '[^.]+')",
    "longest_label": "array_max(transform(split(host, '[.]'), part -> length(part)))",
    "host_hyphens": "regexp_count(host, '-')",
    "host_digit_ratio": "regexp_count(host, '[0-9]') / greatest(length(host), 1)",
    "path_length": "length(path)",
    "path_depth": "regexp_count(path, '[^/]+')",
    "digit_ratio": "regexp_count(url, '[0-9]') / greatest(length(url), 1)",
    "entropy": f"aggregate({_CHARACTER_FREQUENCIES}, 0D, (bits, p) -> bits - coalesce(p * log2(p), 0))",
    "n_parameters": "regexp_count(query, '[^&]+')",
    "query_length": "length(query)",
}
# The top-level domain and the file extension.
_SUFFIXES = {
    "host_suffix": "substring_index(host, '.', -1)",
    "path_suffix": r"lower(regexp_extract(path, r'\.(\w{1,8})\z', 1))",
}
# Pseudocount for smoothing each suffix's block rate toward the global rate.
_PRIOR_URLS = 20
_EXAMPLES_PER_TASK = 25_000


def parse_urls(pages: DataFrame) -> DataFrame:
    """Parse ``url`` into ``host`` (ASCII-lowercased), ``path`` and ``query`` columns.

    All three are empty if the URL is null or has no ``://``. The host retains any port or username.
    """
    host, path, query = (
        rf"regexp_extract(coalesce(url, ''), r'://([^/?#]*)([^?#]*)\??([^#]*)', {group})"
        for group in (1, 2, 3)
    )
    return with_columns(pages, host=_ascii_lower(host), path=path, query=query)


def apply_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the longest ``rule`` matching ``host`` and ``path``, and its ``rule_verdict``.

    Both are null if no rule matches. A rule applies to its host and all subdomains, and matches by
    path prefix. Block rules win ties, and rules containing nulls are ignored. The rule set can be
    arbitrarily large because it is joined on the domain suffixes of the distinct hosts.
    """
    rules = rules.selectExpr(
        f"{_ascii_lower('host')} AS domain", "path", "verdict"
    ).dropna()
    max_depth = (
        summarize(rules, depth="max(size(split(domain, '[.]')))").first()["depth"] or 1
    )
    suffixes = f"transform(sequence(1, {max_depth}), labels -> substring_index(host, '.', -labels))"
    domains = pages.select("host").distinct()
    domains = domains.selectExpr(
        "host", f"explode(array_distinct({suffixes})) AS domain"
    )
    rule = "struct(length(domain || path) AS length, verdict, domain || path AS name, path)"
    rules_by_host = summarize(
        domains.join(rules, "domain"), ["host"], rules=f"collect_set({rule})"
    )

    joined = LookupTable.of(rules_by_host).attach_to(pages, ["host"])
    joined = with_columns(
        joined, rules="array_max(filter(rules, rule -> startswith(path, rule.path)))"
    )
    return with_columns(joined, rule="rules.name", rule_verdict="rules.verdict").drop(
        "rules"
    )


@dataclass(frozen=True)
class UrlClassifier:
    """Gradient-boosted tree classifier using lexical URL features and suffix statistics."""

    suffixes: dict[str, LookupTable]
    block_rate: float
    trees: GBTClassificationModel | None = None

    @classmethod
    def fit(
        cls,
        labeled: DataFrame,
        pages: DataFrame,
        max_examples: int = 500_000,
        n_trees: int = 20,
        max_depth: int = 4,
        seed: int = 42,
    ) -> UrlClassifier:
        """Fit on rows with a ``url`` and a boolean ``blocked`` label, ignoring null labels.

        Suffix frequencies are computed over all ``pages``, and suffix block rates over all labeled
        rows. The trees are trained on a random sample of up to ``max_examples`` labeled rows. With
        only one class, the model always predicts that class; with no labels, it allows every URL.
        """
        labeled = labeled.selectExpr("url", "int(blocked) AS label").filter(
            "label IS NOT NULL"
        )
        n_labeled, block_rate = summarize(
            labeled, n="count(*)", rate="coalesce(avg(label), 0)"
        ).first()
        all_urls = parse_urls(
            union_by_name([labeled, pages.selectExpr("url", "1 AS page")])
        )
        smoothed_block_count = f"count_if(label = 1) + {_PRIOR_URLS * block_rate}D"
        stat_exprs = {
            "frequency": "ln(1 + count(page))",
            "rate": f"({smoothed_block_count}) / (count(label) + {_PRIOR_URLS})",
        }
        suffixes = {}
        for name, suffix in _SUFFIXES.items():
            aggs = {f"{name}_{statistic}": sql for statistic, sql in stat_exprs.items()}
            suffixes[name] = LookupTable.of(
                summarize(with_columns(all_urls, **{name: suffix}), [name], **aggs)
            )
        baseline = cls(suffixes, block_rate)
        if block_rate in (0, 1):
            return baseline

        sample = bounded_sample(labeled.distinct(), "url", max_examples)
        sample = sample.repartition(
            -(-min(n_labeled, max_examples) // _EXAMPLES_PER_TASK)
        )
        examples = baseline._with_features(parse_urls(sample)).select(
            "features", "label"
        )
        estimator = GBTClassifier(
            maxIter=n_trees, maxDepth=max_depth, stepSize=0.2, seed=seed
        )
        return cls(suffixes, block_rate, estimator.fit(materialize(examples)))

    def score(self, pages: DataFrame) -> DataFrame:
        """Add ``score``, the predicted block probability, to the output of ``parse_urls``."""
        if self.trees is None:
            return with_columns(pages, score=lit(float(self.block_rate)))
        scored = self.trees.transform(self._with_features(pages))
        return scored.select(
            *pages.columns, vector_to_array("probability")[1].alias("score")
        )

    def _with_features(self, pages: DataFrame) -> DataFrame:
        features = [f"coalesce(double({sql}), 0)" for sql in LEXICAL_FEATURES.values()]
        for name, suffix_stats in self.suffixes.items():
            pages = suffix_stats.attach_to(
                with_columns(pages, **{name: _SUFFIXES[name]}), [name]
            )
            features.append(f"coalesce({name}_frequency, 0)")
            features.append(f"coalesce({name}_rate, {self.block_rate}D)")
        return with_columns(
            pages, features=array_to_vector(expr(f"array({', '.join(features)})"))
        )


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    classifier: UrlClassifier,
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and model ``score`` per row.

    The verdict (``allow`` or ``block``) comes from the matching rule, falling back to the model.
    Null or malformed URLs match no rule and are scored like any other URL.
    """
    scored = classifier.score(
        apply_rules(parse_urls(pages.select("page_id", "url")), rules)
    )
    verdict = (
        f"coalesce(rule_verdict, if(score >= {threshold}, 'block', 'allow')) AS verdict"
    )
    return scored.selectExpr("page_id", "host", "path", "rule", verdict, "score")


def _ascii_lower(text: str) -> str:
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"
