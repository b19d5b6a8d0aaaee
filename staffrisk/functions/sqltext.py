"""Fragments for the reference SQL that states, in DuckDB's dialect, what several
jobs return. The SQL serves as an independent statement of the results in tests."""

# Characters trimmed from both ends of codes: ASCII white space, U+00A0, U+3000.
WS = "(' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160) || chr(12288))"


def strip(c: str) -> str:
    return f"trim({c}, {WS})"


def code(c: str) -> str:
    return f"nullif(upper({strip(c)}), '')"


def label(c: str) -> str:
    return f"nullif(lower({strip(c)}), '')"


def year_end(y: str) -> str:
    return f"make_timestamp({y}, 12, 31, 0, 0, 0)"


def fold(emp: str, folds: int = 5) -> str:
    return f"(('0x' || substr(md5('fold:' || CAST({emp} AS VARCHAR)), 1, 8))::UBIGINT % {folds})::INTEGER"


def f_beta(tp: str, fp: str, fn: str) -> str:
    return (f"CASE WHEN 13 * {tp} + 9 * {fn} + 4 * {fp} = 0 THEN 0.0 "
            f"ELSE 13.0 * {tp} / (13 * {tp} + 9 * {fn} + 4 * {fp}) END")


def ratio(num: str, den: str) -> str:
    return f"CASE WHEN {den} = 0 THEN 0.0 ELSE CAST({num} AS DOUBLE) / {den} END"
