"""Daily figures against a plain replay that stops at the end of each day."""

from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest
from test_temporal import Watcher, pq

from tidemark.plans import daily


def amount(text):
    try:
        value = Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
    except (InvalidOperation, TypeError):
        return Decimal(0)
    return value if abs(value) < 10**10 else Decimal(0)


class Diary(Watcher):
    """Notes the members' figures whenever a day of their source ends."""

    def __init__(self, folder):
        log = pq.read_table(f"{folder}/row_changes.parquet").to_pylist()
        self.days, self.figures = {}, {}
        for source in {r["source"] for r in log}:
            own = [((r["log_seq"], r["log_pos"], r["row_idx"]), r["event_time"] // 86400) for r in log if r["source"] == source]
            self.days[source] = [(d, min((c for c, x in own if x > d), default=None)) for d in sorted({d for _, d in own})]
        super().__init__(folder)
        for source in self.days:
            self.close(source, None)

    def apply(self, source, c, r, names):
        self.close(source, c)
        super().apply(source, c, r, names)

    def close(self, source, c):
        days = self.days[source]
        while days and (c is None or (days[0][1] is not None and days[0][1] <= c)):
            day = date(1970, 1, 1) + timedelta(days.pop(0)[0])
            for row in self.rows.get((source, "members"), {}).values():
                n, total = self.figures.get((source, day, row.get("status")), (0, Decimal(0)))
                self.figures[source, day, row.get("status")] = n + 1, total + amount(row.get("credit"))


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_daily_member_credit(spark, data_dir, name):
    folder = f"{data_dir}/{name}"
    rows = daily.daily_member_credit(spark, folder).collect()
    got = {(r["source"], r["day"], r["status"]): (r["members"], r["credit"]) for r in rows}
    assert len(got) == len(rows) and got == Diary(folder).figures
