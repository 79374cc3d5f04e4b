"""Exact sums of doubles of any size, whatever the order of addition.

Each value counts as the decimal number that it is written as.  Values with at most nine decimals
and 15 digits before the point, which is nearly all business data, are summed as one decimal.
If a table has others, values are cut into bands of 18 decimal digits, and each band is summed on
its own.  A look at the data decides which bands are needed, so ordinary data costs one sum.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbed.functions.jsonfields import with_columns_once

PLAIN = "decimal(38,9)"
PLAIN_LIMIT = 1e15
BAND = 18
WHOLE = "decimal(38,0)"


def is_plain(value: Column) -> Column:
    """Whether a value is exactly a decimal with nine places and few enough digits."""
    return F.coalesce((F.abs(value) < PLAIN_LIMIT) & (value.try_cast(PLAIN).cast("double") == value), F.lit(False))


def _digits(value: Column) -> tuple[Column, Column]:
    """A finite double as a whole number and the power of ten that it is multiplied by."""
    text = value.cast("string")
    mantissa = F.substring_index(text, "E", 1)
    power = F.when(text.contains("E"), F.substring_index(text, "E", -1).try_cast("int")).otherwise(0)
    places = F.length(F.substring_index(mantissa, ".", -1))
    return F.replace(mantissa, F.lit("."), F.lit("")).try_cast("decimal(19,0)"), power - places


def _band(power: Column) -> Column:
    return F.floor(power / BAND).cast("int")


@dataclass(frozen=True)
class ExactSum:
    """How to sum a column: ``bands`` is None for plain decimals, else the first band and the last.

    ``split`` adds the columns to sum, ``parts``, and ``total`` turns their sums into the sum of the
    values.  Sums of parts may be added up further before that, in any order.
    """

    bands: tuple[int, int] | None = None

    @classmethod
    def of(cls, rows: DataFrame, column: str) -> ExactSum:
        """The way that suits all values of a column.  Reads the column once."""
        value = F.col(column).cast("double")
        band = F.when(~is_plain(value) & _finite(value), _band(_digits(value)[1]))
        found = rows.where(value.isNotNull()).agg(
            F.min(is_plain(value)).alias("plain"), F.min(band).alias("low"), F.max(band).alias("high")).first()
        if found.plain is None or found.plain:
            return cls()
        # Plain values lie in the bands from -1 to 0 and may reach into the next one.
        return cls((min(-2, found.low if found.low is not None else 0), max(1, (found.high if found.high is not None else 0) + 1)))

    @property
    def parts(self) -> list[str]:
        """Names of the columns to sum."""
        return ["sum_part_0"] if self.bands is None else [f"sum_part_{k}" for k in range(self.bands[1] - self.bands[0] + 2)]

    def split(self, rows: DataFrame, column: str) -> DataFrame:
        """Add the parts of a column; a null has null parts."""
        value = F.col(column).cast("double")
        if self.bands is None:
            return rows.withColumn(self.parts[0], value.cast(PLAIN))
        whole, power = _digits(F.when(_finite(value), value))
        once = with_columns_once(with_columns_once(rows, {"__whole": whole, "__power": power}), {
            "__band": _band(F.col("__power")),
            "__digits": (F.col("__whole") * F.concat(F.lit("1"), F.repeat(F.lit("0"), F.pmod("__power", F.lit(BAND)))).cast("decimal(18,0)")).cast(WHOLE)})
        limit = F.lit(10 ** BAND).cast(WHOLE)
        once = with_columns_once(once, {"__low": (F.col("__digits") % limit).cast(WHOLE)})
        once = with_columns_once(once, {"__high": ((F.col("__digits") - F.col("__low")) / limit).cast(WHOLE)})
        cut = [F.when(value.isNotNull(), F.when(F.col("__band") == b, F.col("__low")).when(F.col("__band") == b - 1, F.col("__high"))
                      .otherwise(0)).cast("decimal(20,0)") for b in range(self.bands[0], self.bands[1] + 1)]
        return once.select(*rows.columns, *[c.alias(n) for c, n in zip([*cut, F.when(~_finite(value), value)], self.parts, strict=True)])

    def total(self, sums: list[Column]) -> Column:
        """The sum as a double, rounded once; null if all parts are."""
        if self.bands is None:
            return sums[0].cast("double")
        limit = F.lit(10 ** BAND).cast(WHOLE)

        def carried(acc: Column, part: Column) -> Column:
            full = (part + acc["carry"]).cast(WHOLE)
            digits = F.pmod(full, limit).cast(WHOLE)
            return F.struct(((full - digits) / limit).cast(WHOLE).alias("carry"),
                            F.concat(F.lpad(digits.cast("string"), BAND, "0"), acc["text"]).alias("text"))

        parts = F.array(*[s.cast(WHOLE) for s in sums[:-1]])
        start = F.struct(F.lit(0).cast(WHOLE).alias("carry"), F.lit("").alias("text"))
        written = lambda values: F.aggregate(values, start, carried)
        as_double = lambda done: F.concat(done["carry"].cast("string"), done["text"], F.lit(f"E{self.bands[0] * BAND}")).cast("double")
        finite = F.when(written(parts)["carry"] < 0, -as_double(written(F.transform(parts, lambda x: (-x).cast(WHOLE)))))
        return F.coalesce(sums[-1], F.when(sums[0].isNotNull(), finite.otherwise(as_double(written(parts)))))


def _finite(value: Column) -> Column:
    return ~F.isnan(value) & (F.abs(value) < float("inf"))
