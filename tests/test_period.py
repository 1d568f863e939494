from __future__ import annotations

from datetime import date

import pytest

from costlens.functions.period import Period


def test_months_roll_over_years():
    p = Period(2024, 1)
    assert (p.bpm, p.pm, p.cm, p.nm) == ("2023-11", "2023-12", "2024-01", "2024-02")
    assert p.lookback_start == date(2023, 11, 1)
    assert Period(2024, 12).next_start == date(2025, 1, 1)
    assert Period(2024, 2).bpm == "2023-12"
    assert Period(2024, 3).name == "March"


def test_parse_and_validate():
    assert Period.parse("2024-07") == Period(2024, 7)
    with pytest.raises(ValueError):
        Period(2024, 13)
    with pytest.raises(ValueError):
        Period.parse("2024")


def test_bare_month_number():
    assert Period.for_month_number(12, as_of=date(2025, 1, 5)) == Period(2024, 12)
    assert Period.for_month_number(3, as_of=date(2025, 4, 2)) == Period(2025, 3)
