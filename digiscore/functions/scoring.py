"""The Customer Digitalization Index (CDI) as column expressions.

    chan = 0.5 * s(pct_trades_digital_90d, 1) + 0.5 * s(app_logins_30d, 30)
    prod = 0.6 * e_statement_flag + 0.4 * robo_advice_flag        (not clamped)
    eng  = 0.5 * s(webinars_90d, 4) + 0.5 * s(alerts_enabled_flag, 1)
    svc  = s(pct_tickets_resolved_digital_90d, 1)
    cdi  = round_half_even(100 * (0.4 * chan + 0.3 * prod + 0.2 * eng + 0.1 * svc))

where s(x, hi) is x / hi clamped to [0, 1], and 0 for null or NaN. The terms
are added in this order in double precision, because floating-point noise
decides near-ties; rint() rounds half to even (one webinar alone gives 2.5,
which scores 2). An input column that is absent counts as 0.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from digiscore.config import ScoreWeights
from digiscore.functions.columns import zero_fill


def scale01(x: Column, hi: float) -> Column:
    """x / hi clamped to [0, 1]; 0 for null or NaN (checked before the clamp)."""
    x = x.cast("double")
    scaled = F.greatest(F.lit(0.0), F.least(F.lit(1.0), x / F.lit(float(hi))))
    return F.when(x.isNull() | F.isnan(x), F.lit(0.0)).otherwise(scaled)


def score_parts(
    df: DataFrame, w: ScoreWeights = ScoreWeights(), instead: Mapping[str, Column] | None = None
) -> dict[str, Column]:
    """The four sub-scores of each row: chan, prod, eng and svc.

    ``instead`` gives other values for some of the inputs.
    """

    def value(name: str) -> Column:
        if instead and name in instead:
            return instead[name]
        return F.col(name) if name in df.columns else F.lit(0.0)

    half = F.lit(0.5)
    chan = half * scale01(value("pct_trades_digital_90d"), 1.0) + half * scale01(value("app_logins_30d"), w.login_cap)
    prod = F.lit(w.e_statement_share) * zero_fill(value("e_statement_flag")) + F.lit(w.robo_share) * zero_fill(
        value("robo_advice_flag")
    )
    eng = half * scale01(value("webinars_90d"), w.webinar_cap) + half * scale01(value("alerts_enabled_flag"), 1.0)
    svc = scale01(value("pct_tickets_resolved_digital_90d"), 1.0)
    return {"chan": chan, "prod": prod, "eng": eng, "svc": svc}


def cdi_from_parts(chan: Column, prod: Column, eng: Column, svc: Column, w: ScoreWeights = ScoreWeights()) -> Column:
    raw = (
        F.lit(w.channel) * chan
        + F.lit(w.product) * prod
        + F.lit(w.engagement) * eng
        + F.lit(w.service) * svc
    )
    return F.rint(F.lit(100.0) * raw).try_cast("int")


def cdi(df: DataFrame, w: ScoreWeights = ScoreWeights(), instead: Mapping[str, Column] | None = None) -> Column:
    """The integer score of each feature row; null where a flag is too large for one."""
    p = score_parts(df, w, instead)
    return cdi_from_parts(p["chan"], p["prod"], p["eng"], p["svc"], w)


def with_score(features: DataFrame, w: ScoreWeights = ScoreWeights()) -> DataFrame:
    return features.withColumn("cdi", cdi(features, w))


def next_best_step(features: DataFrame, w: ScoreWeights = ScoreWeights()) -> DataFrame:
    """(customer_id, cdi, step, cdi_after): the one habit whose full adoption raises the score most.

    A step raises one input to its full value and leaves the others. The first
    step in this order wins a tie; without a step that gains anything, ``step``
    is null and ``cdi_after`` is the score itself.
    """
    steps = {
        "trades": ("pct_trades_digital_90d", 1.0),
        "logins": ("app_logins_30d", w.login_cap),
        "e_statement": ("e_statement_flag", 1.0),
        "robo_advice": ("robo_advice_flag", 1.0),
        "webinars": ("webinars_90d", w.webinar_cap),
        "tickets": ("pct_tickets_resolved_digital_90d", 1.0),
    }
    after = {s: cdi(features, w, {c: F.greatest(zero_fill(c), F.lit(full))}) for s, (c, full) in steps.items()}
    scored = features.select("customer_id", cdi(features, w).alias("cdi"), *[c.alias(s) for s, c in after.items()])
    best = scored.withColumn("best", F.greatest(*steps))
    step = F.coalesce(*[F.when(F.col(s) == F.col("best"), F.lit(s)) for s in steps])
    gains = F.col("best") > F.col("cdi")
    return best.select(
        "customer_id", "cdi", F.when(gains, step).alias("step"), F.when(gains, F.col("best")).otherwise(F.col("cdi")).alias("cdi_after")
    )
