"""DuckDB expressions for string parsing and period labels, used by the `sql` modules to build their statements."""


def whole_number(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, ' *-?[0-9]{{1,18}} *') THEN TRY_CAST({text} AS BIGINT) END"


def dot_number(text: str) -> str:
    cleaned = f"regexp_replace({text}, '[$ ]', '', 'g')"
    return f"CASE WHEN regexp_full_match({cleaned}, '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST({cleaned} AS DOUBLE) END"


def comma_number(text: str) -> str:
    cleaned = f"regexp_replace({text}, '[$ .]', '', 'g')"
    number = f"TRY_CAST(replace({cleaned}, ',', '.') AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({cleaned}, '-?[0-9]+(,[0-9]+)?') THEN {number} END"


def parse_fraction(text: str) -> str:
    number = dot_number(text)
    return f"CASE WHEN {number} > 1 THEN {number} / 100 ELSE {number} END"


def day_text(text: str) -> str:
    pattern = (
        " *[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])? *"
    )
    parsed_date = (
        f"try_strptime(split_part(trim({text}, ' '), ' ', 1), '%d/%m/%Y')::DATE"
    )
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') AND {text} NOT LIKE '%/0000%' THEN {parsed_date} END"


def trim_whitespace(text: str) -> str:
    return rf"regexp_replace({text}, '^[\s\v\xA0]+|[\s\v\xA0]+$', '', 'g')"


def flag_text(flag: str) -> str:
    return f"upper({flag}::VARCHAR)"


def half_month_label(day: str) -> str:
    return f"strftime({day}, '%Y-%m') || CASE WHEN day({day}) <= 15 THEN ' Q1' ELSE ' Q2' END"


def seconds_between(start: str, end: str) -> str:
    return f"(epoch_us({end}) - epoch_us({start})) // 1000000"
