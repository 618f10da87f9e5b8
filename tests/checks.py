"""SQL predicates shared across tests."""

from tradeloom.schemas import SYSTEM_IDS

COMPACT_UUID_PATTERN = "[0-9A-F]{12}4[0-9A-F]{3}[89AB][0-9A-F]{15}"

ID_FORMAT_CHECKS = [
    "regexp_full_match(uid, '[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}')",
    *(
        f"regexp_full_match({column}, '{prefix}[0-9A-F]{{12}}')"
        for column, prefix in SYSTEM_IDS.items()
    ),
]


def in_working_hours(time_col: str) -> str:
    return f"hour({time_col}) BETWEEN 9 AND 17"


def on_past_business_day(time_col: str) -> str:
    return f"{in_working_hours(time_col)} AND isodow({time_col}) < 6 AND {time_col}::DATE BETWEEN '2019-06-14' AND '2024-06-14'"


def between_start_and_as_of(time_col: str, start_col: str) -> str:
    return f"{in_working_hours(time_col)} AND {time_col}::DATE BETWEEN {start_col}::DATE AND '2024-06-14'"


def block_date_checks(max_days_to_allocation: int) -> list[str]:
    return [
        "settlement_date = block_time + INTERVAL 3 DAY",
        in_working_hours("allocation_tradedatetime"),
        f"allocation_tradedatetime::DATE - block_time::DATE BETWEEN 1 AND {max_days_to_allocation}",
        f"""settlement_confirm_date IS NULL OR {in_working_hours("settlement_confirm_date")}
            AND settlement_confirm_date::DATE - block_time::DATE BETWEEN 1 AND 5""",
    ]


def ramp(day: str) -> str:
    return f"least(1, (69.5::DOUBLE + {day}) / 100)"
