"""Money and weight of a collection box, computed exactly.

Amounts are computed in whole cents and weights in hundredths of a gram, as
64-bit integers: exact, and far cheaper than decimal arithmetic whose
precision grows past 18 digits over 17 terms. Conversion to DECIMAL(18,2)
happens once per output value, after any aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tirelire.sources.schemas import DENOMINATION_COLUMNS, TOTAL

# Face value in euros of each coin and note, in counting order
# (cent1, cents2, cents5, cents10, cents20, cents50, euro1, euro2,
#  euro5, euro10, euro20, euro50, euro100, euro200, euro500).
FACE_VALUES = ["0.01", "0.02", "0.05", "0.10", "0.20", "0.50", "1", "2",
               "5", "10", "20", "50", "100", "200", "500"]

# Weight in grams of each coin and note, same order.
UNIT_WEIGHTS = ["2.30", "3.06", "3.92", "4.10", "5.74", "7.80", "7.50", "8.50",
                "0.60", "0.70", "0.80", "0.90", "1.00", "1.10", "1.10"]


def _hundredths(text: str) -> int:
    """``"2.30"`` -> 230: a two-decimal constant as an exact integer of hundredths."""
    whole, _, frac = text.partition(".")
    return int(whole) * 100 + int((frac + "00")[:2])


def _weighted_counts(factors: list[str], prefix: str) -> list[str]:
    return [f"CAST(`{prefix}{c}` AS BIGINT) * {_hundredths(f)}" for c, f in zip(DENOMINATION_COLUMNS, factors)]


def _gift_cents_sql(column: str) -> str:
    # DECIMAL(12,2) gifts become exact whole cents.
    return f"CAST(`{column}` * 100 AS BIGINT)"


def _gift_cents(column: Column) -> Column:
    return (column * F.lit(100)).cast("bigint")


def amount_cents(prefix: str = "") -> Column:
    """Coins and notes at face value plus cheque and card gifts, in cents.

    There is no COALESCE on purpose: one NULL term makes the whole amount NULL,
    so a sum of amounts skips that session while a row count still includes it.
    The sum is given as one SQL expression, built in a single call.
    """
    terms = _weighted_counts(FACE_VALUES, prefix)
    terms += [_gift_cents_sql(prefix + "don_cheque"), _gift_cents_sql(prefix + "don_creditcard")]
    return F.expr(" + ".join(terms))


def weight_centigrams(prefix: str = "") -> Column:
    """Weight of the coins and notes in hundredths of a gram; gifts weigh nothing."""
    return F.expr(" + ".join(_weighted_counts(UNIT_WEIGHTS, prefix)))


def from_hundredths(value: Column) -> Column:
    """An integer count of hundredths as DECIMAL(18,2)."""
    return (value.cast("decimal(20,0)") / F.lit(100)).cast(TOTAL)


def amount(prefix: str = "") -> Column:
    """The session amount in euros, DECIMAL(18,2)."""
    return from_hundredths(amount_cents(prefix))


def weight(prefix: str = "") -> Column:
    """The session weight in grams, DECIMAL(18,2)."""
    return from_hundredths(weight_centigrams(prefix))


def total_amount(used: Column | None = None) -> Column:
    """Sum of the session amounts (of the sessions where ``used`` holds); NULLs are
    skipped and the sum is NULL when every amount is."""
    cents = amount_cents() if used is None else F.when(used, amount_cents())
    return from_hundredths(F.sum(cents))


def total_weight(used: Column | None = None) -> Column:
    """Sum of the session weights (of the sessions where ``used`` holds), NULLs skipped."""
    grams = weight_centigrams() if used is None else F.when(used, weight_centigrams())
    return from_hundredths(F.sum(grams))


def total_money(column: str, used: Column | None = None) -> Column:
    """Sum of a DECIMAL(12,2) money column as DECIMAL(18,2)."""
    cents = _gift_cents(F.col(column))
    return from_hundredths(F.sum(cents if used is None else F.when(used, cents)))
