"""Air quality index from concentration bands.

A band maps a closed concentration interval [low, high] of one pollutant onto
an index interval [aqi_low, aqi_high].  A pollutant's sub-index is the linear
interpolation inside the band that holds the concentration; a value in a gap
between bands, below the first band or above the last one has no sub-index.
The overall AQI of a reading is its largest sub-index, rounded to two decimals.

A band table of the usual size (80 rows, say) is read once on the driver and
compiled into ``CASE WHEN`` expressions.  The per-reading work is then a narrow, code-generated projection:
no join, no shuffle and no Python on the executors.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airq.functions.numeric import greatest_of, round_half_even

# Pollutants that have bands, in the order ties are resolved.
BANDED_POLLUTANTS = ("pm2_5", "pm10", "co", "no2", "so2", "o3")
DEFAULT_SCHEME = 1
# Larger band tables are joined instead of being compiled into expressions.
MAX_BAND_ROWS = 1_000

# Default concentration bands (scheme 1), the breakpoints of the US EPA AQI table the
# features were defined with: (pollutant, low, high, aqi_low, aqi_high), both ends inclusive.
# The gaps between neighbouring bands are part of the definition and must stay.
DEFAULT_BANDS = (
    ("pm2_5", 0.0, 12.0, 0, 50),
    ("pm2_5", 12.1, 35.4, 51, 100),
    ("pm2_5", 35.5, 55.4, 101, 150),
    ("pm2_5", 55.5, 150.4, 151, 200),
    ("pm2_5", 150.5, 250.4, 201, 300),
    ("pm2_5", 250.5, 350.4, 301, 400),
    ("pm2_5", 350.5, 500.4, 401, 500),
    ("pm10", 0.0, 54.0, 0, 50),
    ("pm10", 55.0, 154.0, 51, 100),
    ("pm10", 155.0, 254.0, 101, 150),
    ("pm10", 255.0, 354.0, 151, 200),
    ("pm10", 355.0, 424.0, 201, 300),
    ("pm10", 425.0, 504.0, 301, 400),
    ("pm10", 505.0, 604.0, 401, 500),
    ("co", 0.0, 4.4, 0, 50),
    ("co", 4.5, 9.4, 51, 100),
    ("co", 9.5, 12.4, 101, 150),
    ("co", 12.5, 15.4, 151, 200),
    ("co", 15.5, 30.4, 201, 300),
    ("co", 30.5, 40.4, 301, 400),
    ("co", 40.5, 50.4, 401, 500),
    ("no2", 0.0, 53.0, 0, 50),
    ("no2", 54.0, 100.0, 51, 100),
    ("no2", 101.0, 360.0, 101, 150),
    ("no2", 361.0, 649.0, 151, 200),
    ("no2", 650.0, 1249.0, 201, 300),
    ("no2", 1250.0, 1649.0, 301, 400),
    ("no2", 1650.0, 2049.0, 401, 500),
    ("so2", 0.0, 35.0, 0, 50),
    ("so2", 36.0, 75.0, 51, 100),
    ("so2", 76.0, 185.0, 101, 150),
    ("so2", 186.0, 304.0, 151, 200),
    ("so2", 305.0, 604.0, 201, 300),
    ("so2", 605.0, 804.0, 301, 400),
    ("so2", 805.0, 1004.0, 401, 500),
    ("o3", 0.0, 54.0, 0, 50),
    ("o3", 55.0, 70.0, 51, 100),
    ("o3", 71.0, 85.0, 101, 150),
    ("o3", 86.0, 105.0, 151, 200),
    ("o3", 106.0, 200.0, 201, 300),
)


@dataclass(frozen=True)
class Band:
    band_id: int | None
    scheme_id: int
    pollutant: str
    low: float
    high: float
    aqi_low: int
    aqi_high: int

    @property
    def slope(self) -> float:
        return (self.aqi_high - self.aqi_low) / (self.high - self.low)


class BandTable:
    """Bands grouped by scheme and pollutant, each list ordered by ``low``."""

    def __init__(self, bands: list[Band]):
        grouped: dict[int, dict[str, list[Band]]] = defaultdict(lambda: defaultdict(list))
        for b in bands:
            grouped[b.scheme_id][b.pollutant.strip().lower()].append(b)
        self._by_scheme = {
            s: {p: sorted(bs, key=lambda b: b.low) for p, bs in per.items()}
            for s, per in grouped.items()
        }

    @property
    def schemes(self) -> list[int]:
        return sorted(self._by_scheme)

    def scheme(self, scheme_id: int = DEFAULT_SCHEME) -> dict[str, list[Band]]:
        if scheme_id not in self._by_scheme:
            raise KeyError(f"band scheme {scheme_id} is not defined")
        return self._by_scheme[scheme_id]

    def with_default(self, scheme_id: int) -> BandTable:
        """The same bands, but those of ``scheme_id`` count where no scheme is named."""
        other = BandTable([])
        other._by_scheme = {**self._by_scheme, DEFAULT_SCHEME: self.scheme(scheme_id)}
        return other


def default_bands() -> BandTable:
    """The built-in scheme-1 bands, without band ids."""
    return BandTable([Band(None, DEFAULT_SCHEME, *row) for row in DEFAULT_BANDS])


def bands_from_table(bands: DataFrame, max_rows: int = MAX_BAND_ROWS) -> BandTable | None:
    """Read a band table (``aqi_bands`` schema), or return None if it has more than ``max_rows`` rows."""
    rows = bands.select(
        "band_id", "scheme_id", "pollutant", "low", "high", "aqi_low", "aqi_high"
    ).limit(max_rows + 1).collect()
    return BandTable([Band(*r) for r in rows]) if len(rows) <= max_rows else None


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sub_index(concentration: Column | str, bands: list[Band]) -> Column:
    """Unrounded sub-index of one pollutant; NULL when no band holds the value."""
    c = _col(concentration)
    expr = None
    for b in bands:
        value = F.lit(b.slope) * (c - F.lit(b.low)) + F.lit(float(b.aqi_low))
        cond = c.between(F.lit(b.low), F.lit(b.high))
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr if expr is not None else F.lit(None).cast("double")


def band_id(concentration: Column | str, bands: list[Band]) -> Column:
    """Id of the band that holds the value, NULL when none does."""
    c = _col(concentration)
    expr = None
    for b in bands:
        cond = c.between(F.lit(b.low), F.lit(b.high))
        value = F.lit(b.band_id).cast("bigint")
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr if expr is not None else F.lit(None).cast("bigint")


def sub_indices(
    columns: list[str], table: BandTable, scheme_id: int = DEFAULT_SCHEME
) -> dict[str, Column]:
    """Sub-index expression per banded pollutant present in ``columns``, in tie order.

    A pollutant for which the scheme has no band has no sub-index.
    """
    scheme = table.scheme(scheme_id)
    present = set(columns)
    return {p: sub_index(F.col(p), scheme.get(p, [])) for p in BANDED_POLLUTANTS if p in present}


def max_sub_index(columns: list[str], table: BandTable, scheme_id: int = DEFAULT_SCHEME) -> Column:
    """Largest sub-index of a reading, unrounded; NULL when no pollutant has one."""
    return greatest_of(list(sub_indices(columns, table, scheme_id).values()))


def overall_aqi(columns: list[str], table: BandTable, scheme_id: int = DEFAULT_SCHEME) -> Column:
    """The reading's AQI: largest sub-index, rounded half to even to two decimals."""
    return round_half_even(max_sub_index(columns, table, scheme_id), 2)


def with_overall_aqi(df: DataFrame, table: BandTable, name: str) -> DataFrame:
    """Add the AQI of :func:`overall_aqi` as column ``name``.

    A missing concentration is read as NaN, which lies in no band either.  The
    code compiled for columns without NULLs is about half as long.  With the usual
    bands it stays below the size from which the JVM only interprets a method.
    """
    present = [p for p in BANDED_POLLUTANTS if p in df.columns]
    given = {f"_given_{p}": F.col(p) for p in present}
    filled = df.withColumns({**given, **{p: F.coalesce(p, F.lit(float("nan"))) for p in present}})
    found = filled.withColumn(name, overall_aqi(present, table))
    return found.withColumns({p: F.col(f"_given_{p}") for p in present}).drop(*given)


def scheme_aqi(columns: list[str], table: BandTable, scheme: Column | str) -> Column:
    """AQI under the scheme named per row; an unknown or NULL scheme uses the default."""
    s = _col(scheme)
    default = overall_aqi(columns, table, DEFAULT_SCHEME)
    expr = None
    for scheme_id in table.schemes:
        if scheme_id == DEFAULT_SCHEME:
            continue
        value = overall_aqi(columns, table, scheme_id)
        cond = s == F.lit(scheme_id)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return default if expr is None else expr.otherwise(default)


def dominant(columns: list[str], table: BandTable, scheme_id: int = DEFAULT_SCHEME) -> tuple[Column, Column]:
    """(pollutant, sub_index) of the pollutant that sets the AQI.

    Ties go to the first pollutant in :data:`BANDED_POLLUTANTS`.  Both are NULL
    when the reading has no sub-index.  Callers should materialise the
    sub-indices as columns first (see :func:`with_sub_indices`) so each band
    chain is evaluated once.
    """
    names = [p for p in BANDED_POLLUTANTS if p in set(columns)]
    top = greatest_of([F.col(f"_si_{p}") for p in names])
    expr = None
    for p in names:
        cond = F.col(f"_si_{p}") == top
        expr = F.when(cond, F.lit(p)) if expr is None else expr.when(cond, F.lit(p))
    pollutant = expr if expr is not None else F.lit(None).cast("string")
    return pollutant, top


def with_sub_indices(df: DataFrame, table: BandTable, scheme_id: int = DEFAULT_SCHEME) -> DataFrame:
    """Add ``_si_<pollutant>`` columns holding each unrounded sub-index."""
    exprs = sub_indices(df.columns, table, scheme_id)
    return df.withColumns({f"_si_{p}": e for p, e in exprs.items()})


def index_level(aqi: Column | str) -> Column:
    """Category 1-5 of an AQI value: 0-50, over 50-100, over 100-150, over 150-200, above 200."""
    a = _col(aqi)
    return (
        F.when(a.isNull(), F.lit(None).cast("int"))
        .when(a <= 50, F.lit(1))
        .when(a <= 100, F.lit(2))
        .when(a <= 150, F.lit(3))
        .when(a <= 200, F.lit(4))
        .otherwise(F.lit(5))
    )


# The six EPA AQI categories, each with the highest index it covers (the last is open-ended).
AQI_CATEGORIES = (
    ("good", 50),
    ("moderate", 100),
    ("unhealthy_for_sensitive_groups", 150),
    ("unhealthy", 200),
    ("very_unhealthy", 300),
    ("hazardous", None),
)


def aqi_category(aqi: Column | str) -> Column:
    """EPA category name of an AQI value; NULL stays NULL."""
    a = _col(aqi)
    expr = F.when(a.isNull(), F.lit(None).cast("string"))
    for name, top in AQI_CATEGORIES:
        expr = expr.when(a <= F.lit(top), F.lit(name)) if top is not None else expr.otherwise(F.lit(name))
    return expr
