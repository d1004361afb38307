"""Allowing or blocking pages by address, with built-in functions only.

Hand-set rules decide where one fits. All other addresses go to a logistic regression on the hashed character n-grams
of host and path. Its score is one column expression, and each step of its training is one aggregate.
"""

import json
import string
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakelight.functions.columns import aggregate_by
from quakelight.llm.tables import let_bind, checkpoint, with_struct_fields

ALLOW, BLOCK = "allow", "block"
NGRAM_SIZES = (3, 5)
NUM_FEATURES = 2**13

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlModel:
    """The weight of each hashed n-gram, and last that of a feature which every address has."""

    weights: tuple[float, ...]

    def block_probability(self, features: Column) -> Column:
        """The score of an address's distinct features, which together form a vector of length 1."""
        # Parsed once when the query is planned; a literal per weight would take seconds to build.
        weights = F.from_json(
            F.lit(json.dumps([round(weight, 5) or 0 for weight in self.weights])),
            "array<double>",
        )

        def probability(inputs: Column) -> Column:
            total = F.aggregate(
                inputs["own"],
                F.lit(0.0),
                lambda total, feature: total + inputs["weights"][feature],
            )
            return 1 / (1 + F.exp(-total / F.sqrt(F.size(inputs["own"]))))

        return let_bind(
            F.struct(features.alias("own"), weights.alias("weights")), probability
        )


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a ``/``, ``?`` or ``#``, with A to Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_PATH_PATTERN, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to a ``?`` or ``#``; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_PATH_PATTERN, 2)


def fit_url_model(
    labelled: DataFrame,
    max_examples: int = 2000,
    steps: int = 12,
    penalty: float = 1e-4,
    features: int = NUM_FEATURES,
) -> UrlModel:
    """Learn from rows of ``url`` and ``blocked``, giving both outcomes the same total weight.

    At most ``max_examples`` distinct rows are used, chosen by their hash; rows with a null are ignored. Without any,
    every address scores one half and is allowed.

    Training is accelerated gradient descent with an L2 ``penalty``. Each weight's step is the inverse of a bound on
    its curvature, so there is no learning rate to tune. Only one sum per weight leaves the executors.
    """
    distinct = labelled.select("url", F.col("blocked").cast("int")).dropna().distinct()
    chosen = distinct.orderBy(F.xxhash64("url"), "url", "blocked").limit(max_examples)
    examples = checkpoint(
        chosen.select(
            _url_features(F.col("url"), features).alias("features"), "blocked"
        )
    ).coalesce(1)
    allowed, blocked = examples.selectExpr(
        "count_if(blocked = 0)", "count_if(blocked = 1)"
    ).first()
    share = F.when(F.col("blocked") == 1, 0.5 / max(blocked, 1)).otherwise(
        0.5 / max(allowed, 1)
    )

    weights = ahead = [0.0] * (features + 1)
    for step in range(steps):
        error = UrlModel(tuple(ahead)).block_probability(F.col("features")) - F.col(
            "blocked"
        )
        pulls = F.struct(
            share.alias("share"),
            (share * error / F.sqrt(F.size("features"))).alias("pull"),
        )
        by_feature = with_struct_fields(examples, pulls).selectExpr(
            "explode(features) AS feature", "share", "pull"
        )
        moved = list(ahead)
        for feature, pull, mass in aggregate_by(
            by_feature, ["feature"], pull="sum(pull)", mass="sum(share)"
        ).collect():
            moved[feature] -= (pull + penalty * ahead[feature]) / (mass / 4 + penalty)
        ahead = [
            new + step / (step + 3) * (new - old) for new, old in zip(moved, weights)
        ]
        weights = moved
    return UrlModel(tuple(weights))


def classify_urls(
    pages: DataFrame, model: UrlModel, rules: Mapping[str, str] | None = None
) -> DataFrame:
    """Add ``host``, ``path``, the deciding ``rule``, the model's ``block_probability`` and the ``verdict``.

    ``rules`` maps a host with the start of a path, such as ``example.com/de/``, to allow or block. A rule also fits
    the subdomains of its host. The longest that fits decides, and of equally long ones the first given. Where none
    fits, a probability above one half blocks. A null address, or one without ``://``, has an empty host and path,
    which the model judges like any other.
    """
    rules = dict(rules or {})
    if not set(rules.values()) <= {ALLOW, BLOCK}:
        raise ValueError(f"a rule's verdict must be {ALLOW} or {BLOCK}")
    host = F.col("host")
    path = F.col("path")
    url = F.col("url")
    deciding = F.when(F.lit(False), F.lit(""))
    for rule in sorted(rules, key=len, reverse=True):
        domain, slash, folder = rule.partition("/")
        fits_host = (host == domain.lower()) | host.endswith(f".{domain.lower()}")
        deciding = deciding.when(fits_host & path.startswith(slash + folder), rule)

    scored = pages.withColumns(
        {"host": url_host(url), "path": url_path(url)}
    ).withColumns(
        {
            "rule": deciding,
            "block_probability": model.block_probability(
                _url_features(url, len(model.weights) - 1)
            ),
        }
    )
    by_rule = F.col("rule").isin(
        [rule for rule, verdict in rules.items() if verdict == BLOCK]
    )
    blocks = F.when(F.col("rule").isNull(), F.col("block_probability") > 0.5).otherwise(
        by_rule
    )
    return scored.withColumn("verdict", F.when(blocks, BLOCK).otherwise(ALLOW))


def _url_features(url: Column, features: int) -> Column:
    """The distinct numbers of an address's n-grams, which differ between host and path, and the constant feature."""
    parts = [
        _hash_ngrams("host", url_host(url), features),
        _hash_ngrams("path", url_path(url), features),
    ]
    return F.array_distinct(F.concat(*parts, F.array(F.lit(features))))


def _hash_ngrams(part: str, text: Column, features: int) -> Column:
    def of_characters(characters: Column) -> Column:
        def starting_at(_: Column, index: Column) -> Column:
            hashes = (
                F.hash(F.lit(part), F.slice(characters, index + 1, size))
                for size in NGRAM_SIZES
            )
            return F.array(*(F.pmod(value, F.lit(features)) for value in hashes))

        return F.flatten(F.transform(characters, starting_at))

    return let_bind(F.split(F.concat(F.lit("^"), F.lower(text)), ""), of_characters)
