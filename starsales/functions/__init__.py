"""Column expressions shared by the operators."""

from starsales.functions.measures import (
    discount_band, margin_pct, month_start, rounded_ratio, totals, unscaled)
from starsales.functions.parsing import (
    parse_date, parse_decimal, parse_int, parse_row_id)
from starsales.functions.zscore import with_group_zscore, with_zscore
