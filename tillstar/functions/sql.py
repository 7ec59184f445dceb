"""DuckDB equivalents of the column cleaning rules, used by each package's ``sql`` module.

Those modules define each query's expected result in SQL, independently of the Spark code. They are
used only by the tests, which run both implementations and compare the results.
"""

from __future__ import annotations

from collections.abc import Iterable

_DECIMAL_PATTERN = r"([0-9]+\.?[0-9]*|\.[0-9]+)"
_MONTHS = "January|February|March|April|May|June|July|August|September|October|November|December"


def is_junk(cell: str) -> str:
    return f"regexp_matches({cell}, '[A-Z0-9]{{10}}')"


def is_blank(cell: str) -> str:
    return rf"regexp_full_match({cell}, '[\t-\r\x{{85}}\p{{Z}}]*')"


def has_missing_marker(cell: str) -> str:
    return f"regexp_matches({cell}, 'N/A|NULL|<NA>')"


def is_uuid(cell: str) -> str:
    return f"regexp_full_match({cell}, '(?i)[0-9a-f]{{8}}(-[0-9a-f]{{4}}){{3}}-[0-9a-f]{{12}}')"


def is_decimal(cell: str) -> str:
    return f"regexp_full_match({cell}, ' *[+-]?{_DECIMAL_PATTERN} *')"


def null_when(condition: str, value: str) -> str:
    return f"CASE WHEN NOT ({condition}) THEN {value} END"


def null_if_junk(cell: str) -> str:
    return null_when(is_junk(cell), cell)


def no_placeholder(cell: str) -> str:
    return null_when(
        f"{is_blank(cell)} OR {has_missing_marker(cell)} OR {is_junk(cell)}", cell
    )


def filled(cell: str) -> str:
    return null_when(f"{cell} IN ('', 'NULL')", cell)


def uuid(cell: str) -> str:
    return f"CASE WHEN {is_uuid(cell)} THEN lower({cell}) END"


def digits(cell: str) -> str:
    return f"nullif(regexp_replace({cell}, '[^0-9]', '', 'g'), '')"


def number(cell: str, number_type: str = "DOUBLE") -> str:
    return f"CASE WHEN {is_decimal(cell)} THEN try_cast({cell} AS {number_type}) END"


def strip_pound_signs(cell: str) -> str:
    return f"replace({cell}, '£', '')"


def clean_price_text(cell: str) -> str:
    return null_if_junk(strip_pound_signs(cell))


def before_last_comma(cell: str) -> str:
    return f"regexp_replace({cell}, ',?[^,]*$', '')"


def date(cell: str) -> str:
    date_pattern = (
        r"\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d"
        rf"|\d{{4}} ({_MONTHS}) \d\d?|({_MONTHS}) \d{{4}} \d\d?"
    )
    return f"""CASE WHEN regexp_full_match({cell}, '{date_pattern}') AND {cell} NOT LIKE '%0000%'
        THEN try_strptime({cell}, ['%Y-%m-%d', '%Y/%m/%d', '%Y %B %d', '%B %Y %d'])::DATE END"""


def time(cell: str) -> str:
    return rf"""CASE WHEN regexp_full_match({cell}, '\d\d?:\d\d?:\d\d?')
        THEN strftime(try_strptime({cell}, '%H:%M:%S'), '%H:%M:%S') END"""


def parse_date_part(cell: str) -> str:
    return f"nullif(try_cast(round_even({number(cell)}, 0) AS INTEGER), 0)"


def normalize_phone(cell: str, country_code: str) -> str:
    national_number = digits(
        rf"regexp_replace({cell}, '\+(1|44|49)|x[\pL\pN_]*', '', 'g')"
    )
    return f"""CASE WHEN {country_code} = 'US' THEN right({national_number}, 10)
        WHEN {country_code} = 'GB' AND {national_number} NOT LIKE '0%' THEN '0' || {national_number}
        ELSE {national_number} END"""


def parse_weight_kg(cell: str) -> str:
    pattern = f"'^ *(?:([0-9]+) *x)? *{_DECIMAL_PATTERN} *(kg|g|ml|oz)?[ .]*$'"
    pack_count, amount, unit = (
        f"regexp_extract({null_if_junk(cell)}, {pattern}, {n})" for n in (1, 2, 3)
    )
    return f"""(coalesce(try_cast({pack_count} AS DECIMAL(19, 0)), 1)
        * try_cast({amount} AS DECIMAL(19, 9))
        * CASE WHEN {unit} IN ('g', 'ml') THEN 0.001 WHEN {unit} = 'oz' THEN 0.0283495 ELSE 1.0 END
        )::VARCHAR::DOUBLE"""


def weight_class(weight: str) -> str:
    return f"""CASE WHEN {weight} < 2 THEN 'Light' WHEN {weight} < 40 THEN 'Mid_sized'
        WHEN {weight} < 140 THEN 'Heavy' WHEN {weight} IS NOT NULL THEN 'Truck_Required' END"""


def channel(store_type: str) -> str:
    return f"if({store_type} = 'Web Portal', 'Web', 'Offline')"


def union_all(queries: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(f"({query})" for query in queries)
