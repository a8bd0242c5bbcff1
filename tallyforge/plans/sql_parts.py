"""SQL expression builders shared by the DuckDB reference queries."""

from __future__ import annotations

_WHITESPACE_PATTERN = r"[\t-\r \x{85}\pZ]+"

# Full-match regex and DuckDB strptime pattern for each time format.
_FORMATS = {
    "iso_date": (r"\d{4}-\d\d-\d\d", "%Y-%m-%d"),
    "us_date": (r"\d\d/\d\d/\d{4}", "%m/%d/%Y"),
    "named_month": (r"\d\d-[A-Za-z]{3}-\d{4}", "%d-%b-%Y"),
    "iso_time": (r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", "%Y-%m-%d %H:%M:%S"),
    "us_time": (r"\d\d/\d\d/\d{4} \d\d:\d\d [AaPp][Mm]", "%m/%d/%Y %I:%M %p"),
}
TIME_FORMAT_NAMES = tuple(_FORMATS)


def strip_whitespace(expr: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace."""
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')"


def normalize_text(expr: str) -> str:
    """Return SQL that trims a string and title-cases each sequence of letters."""
    tokens = rf"regexp_extract_all(lower({strip_whitespace(expr)}), '\pL+|\PL+|^$')"
    return f"array_to_string([upper(run[1]) || run[2:] FOR run IN {tokens}], '')"


def parse_timestamp(expr: str, *formats: str) -> str:
    """Return SQL to parse a timestamp in any given format (default ``iso_time``), else null."""
    parse_exprs = (
        f"if(regexp_full_match({expr}, '{regex}'), try_strptime({expr}, '{pattern}'), NULL)"
        for regex, pattern in map(_FORMATS.get, formats or ["iso_time"])
    )
    return f"coalesce({', '.join(parse_exprs)})"


def normal_tail(z: str) -> str:
    """Return SQL for a two-sided normal p-value via Craig's (1991) integral, as DuckDB lacks erf."""
    return _craig_integral(f"exp(-pow({z}, 2) / 2 / pow(sin(angle), 2))")


def t_tail(t: str, dof: str) -> str:
    """Return SQL for a two-sided Student's t p-value via a Craig-type integral."""
    return _craig_integral(
        f"pow(1 + pow({t}, 2) / ({dof}) / pow(sin(angle), 2), -({dof}) / 2)"
    )


def _craig_integral(integrand: str, steps: int = 20_000) -> str:
    angles = f"[(step + 0.5) * pi() / 2 / {steps} FOR step IN range({steps})]"
    tail_probability = f"list_avg([{integrand} FOR angle IN {angles}])"
    return f"[if(tail < 1e-300, 0, tail) FOR tail IN [{tail_probability}]][1]"


def correlation(y: str, x: str) -> str:
    """Return a SQL aggregate for Pearson's r, which is null if either column is constant."""
    return f"if(min({x}) < max({x}) AND min({y}) < max({y}), corr({y}, {x}), NULL)"


def regression_aggregates(y: str, x: str) -> str:
    """Return SQL aggregates: ``n``, ``r``, ``intercept``, ``slope``, ``r_squared``, ``slope_se``."""
    return f"""
        count(*) AS n,
        {correlation(y, x)} AS r,
        if(min({x}) < max({x}), regr_slope({y}, {x}), NULL) AS slope,
        avg({y}) - slope * avg({x}) AS intercept,
        r * r AS r_squared,
        if(n > 2 AND slope IS NOT NULL,
           sqrt(regr_syy({y}, {x}) * if(1 - r_squared > 1e-12, 1 - r_squared, 0)
                / (n - 2) / regr_sxx({y}, {x})),
           NULL) AS slope_se"""
