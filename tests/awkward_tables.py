"""Synthetic input tables for the tests, with deliberately malformed text and JSON.

Values are drawn from very small sets, so ties, collisions and boundary values are common. The data satisfies
only the guarantees of the real sources: keys are non-null, and rows that share a key are exact duplicates.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tallyhall.monitoring.jobs import FLOWS
from tallyhall.sources.inputs import LEVELS, LINE_SEGMENTS, SEGMENTS

TEXTS = (
    None,
    "",
    " padded ",
    'say "hi"',
    "a,b",
    "two\nlines",
    "cr\r",
    "crlf\r\nnext",
    "back\\slash",
    "blåbær 🫐",
)
AMOUNTS = (
    None,
    *map(Decimal, ("0.00", "-0.50", "10.00", "-10.00", "20.00", "1234567890123456.78")),
)
DAYS = (
    None,
    date(2022, 12, 31),
    date(2023, 1, 1),
    date(2023, 7, 9),
    date(2024, 2, 29),
    date(2024, 7, 1),
)
PERIODS = ("2024-01",) * 8 + (
    "2024-12",
    "2023-07",
    "2024-13",
    "2024-1",
    "2024-01\n",
    "",
    "../x",
    None,
)
CODES = {
    "state_account": ("07000000",) * 9 + ("7000000", "08000000", None),
    "account": ("400000000000",) * 6
    + ("300000000000", "ØVRIG0000001", "900000000000", "4", "", None),
    "cost_centre": ("000100",) * 6 + ("000200", "000300", " 000100", 'a,"b', None),
    "product": ("ab",) * 6 + ("a",) * 3 + (None,),
    "task": ("c",) * 6 + ("bc",) * 3 + (None,),
    "common": ("000000",) * 20 + ("", None),
}
# Fictitious user names.
USERS = ("åse", "ÅSE", " åse ", "bo", "bo", "svc", "svc", "svc", "", "  ", None)
BROKEN_JSON = (None, "", "[]", "null", "7")
BROKEN_JSON += (
    '{"id":"B1"',
    '{"id":"B1"} x',
    '{"id":"B1"}]',
    "{'id':'B1'}",
    '[{"id":"B1"}]',
)


class _RandomGenerator(random.Random):
    def pick(self, *values):
        return self.choice(values)

    def moment(self, start: datetime, step_minutes: int, n_steps: int) -> datetime:
        """Return a random timestamp at a fixed step from `start`, with up to one microsecond of jitter."""
        offset = timedelta(
            minutes=step_minutes * self.randrange(n_steps),
            microseconds=self.pick(0, 0, 0, 1, -1),
        )
        return start + offset

    def codes(self, segments) -> dict:
        return {segment: self.choice(CODES[segment]) for segment in segments}

    def with_copies(self, rows: list[dict]) -> list[dict]:
        """Return the rows in random order, with some duplicated once and one duplicated many times."""
        with_duplicates = (
            rows
            + self.sample(rows, len(rows) // 5)
            + [self.choice(rows)] * (len(rows) // 3)
        )
        return self.sample(with_duplicates, len(with_duplicates))

    def landing(self, feed: str) -> dict:
        run_id, landed_at = self.pick(
            ("z:first+00", datetime(2024, 4, 30, 23, 59)),
            ("m 50%/b", datetime(2024, 9, 1)),
            ("a=tied", datetime(2024, 12, 31, 6)),
            *[("b*tied", datetime(2024, 12, 31, 6))] * 3,
        )
        return {
            "feed": feed,
            "run_id": run_id,
            "landed_at": landed_at - timedelta(days=self.pick(0, 0, 1, 200)),
        }


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = _RandomGenerator(seed)
    return {
        "ledger_lines": rng.with_copies(
            [_make_ledger_line(rng, index) for index in range(400)]
        ),
        "segment_members": [_make_member(rng, index) for index in range(150)],
        "account_strings": [
            {
                "string_id": index,
                **rng.codes(SEGMENTS),
                "is_enabled": rng.pick(1, 0, 0, None),
            }
            for index in range(12)
        ],
        "structure_extracts": rng.with_copies(_make_extracts(rng)),
        "plan_lines": [_make_plan_line(rng, index) for index in range(400)],
        "invoice_versions": rng.with_copies(
            [row for index in range(40) for row in _make_invoice_versions(rng, index)]
        ),
        "purchase_orders": rng.with_copies(
            [_make_purchase_order(rng, index) for index in range(14)]
        ),
        "landed_records": [_make_landed_record(rng, index) for index in range(500)],
        "audit_events": rng.with_copies(
            [
                row
                for index in range(250)
                for row in _make_audit_event_deliveries(rng, index)
            ]
        ),
        "job_polls": rng.with_copies([_make_poll(rng, index) for index in range(400)]),
        "test_results": rng.with_copies(
            [_make_test_result(rng, index) for index in range(200)]
        ),
        "db_objects": [_make_catalog_entry(rng, index) for index in range(110)],
        "role_assignments": rng.with_copies(
            [_make_role_assignment(rng, index) for index in range(30)]
        ),
        "unit_cost_centres": [
            {
                "link_id": index,
                "unit": _make_unit(rng),
                "cost_centre": rng.choice(CODES["cost_centre"][5:]),
            }
            for index in range(10)
        ],
    }


def _make_ledger_line(rng: _RandomGenerator, index: int) -> dict:
    return {
        "line_id": (index - 5) * rng.pick(1, 10**15),
        "voucher_id": rng.pick(1, 1, rng.randrange(60), -(2**40)),
        "ledger": rng.pick("cash", "cash", "cash", "accrual", "accrual", "Cash"),
        "period_name": rng.choice(PERIODS),
        "ledger_date": rng.choice(DAYS),
        "fk_state_account": rng.pick(
            *(f"pk{member}" for member in (0, 6, 12, 18, 24, 30, 1)), "nowhere", None
        ),
        **rng.codes(LINE_SEGMENTS),
        "is_voucher": rng.pick(1, 1, 1, 1, 0, None),
        "net": rng.choice(AMOUNTS),
        "supplier_id": rng.pick(None, 1, 2),
        "customer_id": rng.pick(None, None, 1),
        "invoice_id": rng.pick(None, 0, rng.randrange(45), rng.randrange(45)),
        "description": rng.choice(TEXTS),
        "posted_at": rng.pick(
            rng.moment(datetime(2024, 6, 29, 4), 480, 9),
            rng.moment(datetime(2024, 3, 1), 130, 999),
        ),
        "loaded_at": rng.pick(
            datetime(2024, 7, 2),
            rng.moment(datetime(2024, 12, 15), 15 * 24 * 60 + 360, 2),
        ),
    }


def _make_member(rng: _RandomGenerator, index: int) -> dict:
    segment = SEGMENTS[index % len(SEGMENTS)] if index < 144 else "project"
    levels = {
        level: rng.pick("07", "07", "7", "Ø8", None)
        for names in LEVELS.values()
        for level in names
    }
    flags = (
        "is_sum_level",
        "is_bookable",
        "is_budgetable",
        "is_active",
        "is_latest_valid",
        "has_hierarchy",
    )
    return {
        "pk": f"pk{index}",
        "segment": segment,
        "code": rng.choice(CODES.get(segment, ("ab", None))),
        "description": rng.choice(TEXTS),
        "yr": rng.pick(2022, 2023, 2024, 2024, None),
        "bookable_from": rng.pick(None, *DAYS),
        "bookable_to": rng.pick(None, *DAYS),
        **{flag: rng.pick(1, 1, 1, 1, 0, None) for flag in flags},
        **levels,
        **{f"{level}_desc": rng.choice(TEXTS) for level in levels},
        **{
            name: rng.choice(TEXTS)
            for name in ("funding_source", "product_area", "owner_cost_centre")
        },
    }


def _make_extracts(rng: _RandomGenerator) -> list[dict]:
    rows, states = [], {}
    for day in (
        date(2023, 6, 30),
        date(2023, 12, 31),
        date(2024, 1, 31),
        date(2024, 2, 1),
        date(2024, 12, 31),
    ):
        for member_id in range(40):
            if member_id not in states or rng.random() < 0.2:
                states[member_id] = {
                    "value_set": rng.pick(*["org_unit"] * 7, "task"),
                    "code": rng.pick(None, *(f"U{unit}" for unit in range(6))),
                    "description": rng.pick(None, "", "unit"),
                    "parent_id": rng.pick(
                        None,
                        *[member_id - 1] * 4,
                        member_id + 2,
                        rng.randrange(42),
                        member_id,
                    ),
                }
            if rng.random() < 0.9:
                rows.append(
                    {"member_id": member_id, "extract_date": day, **states[member_id]}
                )
    return rows


def _make_plan_line(rng: _RandomGenerator, row_id: int) -> dict:
    invalid_amounts = (
        None,
        "",
        "1,5",
        "1.234",
        "+1",
        "1.",
        "1e3",
        "NaN",
        "٣",
        "1\n",
        "\t1",
        "1" * 17,
    )
    return {
        "row_id": row_id,
        **rng.landing(
            rng.pick(
                "budget", "budget", "forecast", "forecast", "forecast_tertial", "Budget"
            )
        ),
        "period_name": rng.choice(PERIODS),
        **rng.codes(SEGMENTS),
        "amount": rng.pick(
            "10",
            "10",
            " -0.5 ",
            "007.25",
            "9" * 16 + ".99",
            rng.choice(invalid_amounts),
        ),
        "remark": rng.pick(None, None, rng.choice(TEXTS)),
    }


def _make_invoice_versions(rng: _RandomGenerator, invoice_id: int) -> list[dict]:
    return [
        {
            "invoice_id": invoice_id,
            "version_no": version,
            "status": rng.pick(
                "received",
                "coded",
                "on_hold",
                *["approved", "paid"] * 2,
                "rejected",
                "PAID",
                None,
            ),
            "handled_by": rng.choice(USERS),
            "supplier_id": rng.pick(1, 1, 1, 2, None),
            "invoice_no": rng.pick("F-1", "f 1", "fø1", "F-1", "--", None),
            "invoice_date": rng.choice(DAYS),
            "due_date": rng.choice(DAYS),
            "po_id": rng.pick(None, 0, rng.randrange(16), rng.randrange(16)),
            **rng.codes(["cost_centre", "account"]),
            "invoice_text": rng.choice(TEXTS),
            "amount": rng.pick(Decimal("10.00"), rng.choice(AMOUNTS)),
            "changed_at": rng.moment(datetime(2024, 6, 29, 4), 480, 9),
            "loaded_at": rng.moment(datetime(2024, 6, 30), 1440, 3),
        }
        for version in rng.sample(
            range(-2, 90), 60 if invoice_id == 0 else rng.randint(1, 4)
        )
    ]


def _make_purchase_order(rng: _RandomGenerator, po_id: int) -> dict:
    lines = [
        {
            "line_no": rng.pick(1, 2, None),
            "quantity": rng.pick(1, 2, 1000, None),
            "unit_price": rng.choice(AMOUNTS),
        }
        for _ in range(rng.randint(1, 3))
    ]
    return {
        "po_id": po_id,
        "supplier_id": rng.pick(1, 2, None),
        "order_date": rng.choice(DAYS),
        "status": rng.pick("open", "open", "closed", None),
        **rng.codes(["cost_centre"]),
        "po_lines": rng.pick(lines, lines, lines, [None, *lines], [], None),
        "loaded_at": datetime(2025, 1, 2),
    }


def _make_landed_record(rng: _RandomGenerator, record_id: int) -> dict:
    def make_id(prefix: str) -> str | None:
        return rng.pick(None, *(f"{prefix}{index}" for index in range(8)))

    def make_numeric_value():
        return rng.pick(12, 0.125, 100.5, 100.5, 0, -3, 1.5e7, "ca. 40", "", None)

    def make_date_range() -> dict:
        invalid_dates = (
            "2024-02-30",
            "31.12.2024",
            "2024-1-1",
            "2024-12-31T00:00",
            None,
        )
        return {
            "starts": rng.pick(
                "2024-02-10",
                "2024-02-10",
                "2024-12-31",
                "2025-01-01",
                rng.choice(invalid_dates),
            ),
            "ends": rng.pick(
                "2024-02-29",
                "2024-12-30",
                "2024-12-31",
                "2099-01-01",
                rng.choice(invalid_dates),
            ),
        }

    address = {
        "street": rng.pick(
            "Åsveien", "ås veien", "Asveien", "Åsvegen", "Åsvei", "Torget", " ", None
        ),
        "house": rng.pick("1 A", "1a", "1a", ""),
        "postcode": rng.pick("0101", "0101", "101"),
    }
    change = {"building": make_id("B"), "value": rng.choice(TEXTS)}
    records_by_feed = {
        "building": {
            "id": make_id("B"),
            "name": rng.choice(TEXTS),
            "kind": "office",
            "address": rng.pick(address, address, "x"),
        },
        "area": {
            "id": make_id("A"),
            "building": make_id("B"),
            "usage": TEXTS[record_id % 3],
            "m2": make_numeric_value(),
        },
        "lease": {
            "id": make_id("L"),
            "building": make_id("B"),
            "parent": rng.pick(None, make_id("L")),
            "m2": make_numeric_value(),
            **rng.codes(["cost_centre"]),
            **make_date_range(),
        },
        "lease_item": {
            "id": make_id(f"I{record_id % 4}"),
            "lease": make_id("L"),
            "article": TEXTS[record_id % 3],
            "annual_amount": make_numeric_value(),
            **make_date_range(),
        },
        "registry_address": {"id": make_id(f"R{record_id % 2}"), **address},
        "correction": {
            "id": f"C{record_id}",
            **change,
            "field": rng.pick("name", "kind", "Name"),
            "made": make_date_range()["starts"],
        },
        "custom_field": {
            "id": f"F{record_id}",
            **change,
            "field": rng.pick("energy_class", "heating", "access", "x"),
        },
        "staff": {
            "id": f"S{record_id // 2}",
            "unit": make_id("U"),
            "building": rng.pick("B0", "B1", make_id("B")),
            "fte": make_numeric_value(),
            "period": rng.pick("2024-12", "2024-12", "2023-01", rng.choice(PERIODS)),
        },
        "scan_reply": {
            rng.pick("defaultDataSource", "defaultdatasource"): rng.pick(
                "fullmakter", "fullmakter ", 7, None
            )
        },
    }
    feed = rng.choice(list(records_by_feed))
    valid_json = json.dumps(
        records_by_feed[feed],
        ensure_ascii=rng.pick(True, False),
        indent=rng.pick(None, 1),
    )
    payload = valid_json if rng.random() < 0.85 else rng.choice(BROKEN_JSON)
    return {"record_id": record_id, **rng.landing(feed), "payload": payload}


def _make_audit_event_deliveries(rng: _RandomGenerator, event_id: int) -> list[dict]:
    start = rng.pick(datetime(2024, 11, 30, 23), datetime(2024, 12, 30, 23))

    def make_event() -> dict:
        details = {
            "ip": "192.0.2.1",
            "client": rng.pick("web", None),
            "rows": rng.pick(5, None, "many"),
        }
        return {
            "app": rng.pick(*["invoicing"] * 6, "planning", "payroll"),
            "occurred_at": rng.pick(
                None, *[rng.moment(start, 30, 9)] * 4, *[rng.moment(start, 5, 2)] * 4
            ),
            "user_name": rng.choice(USERS),
            "event_type": rng.pick(
                *["login_failed"] * 6,
                "login",
                "edit",
                "approve",
                "export",
                "export",
                None,
            ),
            "details": rng.pick(json.dumps(details), rng.choice(BROKEN_JSON)),
        }

    event = make_event()
    load_times = rng.sample(
        [start + timedelta(hours=hours) for hours in (1, 5, 29)], rng.pick(1, 1, 2)
    )
    return [
        {
            "event_id": event_id,
            **rng.pick(event, event, make_event()),
            "loaded_at": loaded_at,
        }
        for loaded_at in load_times
    ]


def _make_poll(rng: _RandomGenerator, poll_id: int) -> dict:
    job_index = rng.pick(0, rng.randrange(90), rng.randrange(90))
    job_rng = rng.pick(*[_RandomGenerator(job_index)] * 9, rng)
    flow = job_rng.pick(*FLOWS, *FLOWS, "payroll")
    log = [
        {
            "msg": rng.choice(TEXTS),
            "level": rng.pick("warning", "error", "warn", None),
            "code": rng.pick("E047", "Q007", None),
        }
        for _ in range(rng.randrange(6))
    ]
    result = {
        "error_message": rng.choice(TEXTS),
        "dbt_run_result": rng.pick(
            None,
            *[
                {
                    "exception": rng.pick(None, None, "", "boom"),
                    "success": rng.pick(True, True, False, None),
                }
            ]
            * 5,
        ),
        "dbt_log": rng.pick(None, log, [None, *log, *log]),
    }
    return {
        "poll_id": poll_id,
        "job_id": f"job{job_index}",
        "flow": flow,
        "run_id": f"run{job_rng.randrange(5)}",
        "job_name": job_rng.pick(*FLOWS.get(flow, ()), "test", "other"),
        "polled_at": rng.moment(datetime(2024, 11, 30, 16), 120, 8),
        "status": rng.pick("done", "done", "done", "error", "DONE", "", None),
        "job_result": rng.pick(None, *[result] * 5),
    }


def _make_object_name(rng: _RandomGenerator) -> str:
    index = rng.randrange(45)
    suffix = (
        "",
        "",
        "_drp_202501",
        "_drp_202502",
        "_drp_202413",
        "_drp_202401\n",
        "_drp_199912",
    )[index % 7]
    name = f"db{index % 3}.marts.blå{index}{suffix}"
    return rng.pick(name, name.upper())


def _make_test_result(rng: _RandomGenerator, result_id: int) -> dict:
    return {
        "result_id": result_id,
        "run_id": f"run{rng.randrange(6)}",
        "table_name": rng.pick(
            "db0.marts.blå0", _make_object_name(_RandomGenerator(rng.randrange(14)))
        ),
        "test_name": rng.pick("unique", "unique", "not_null"),
        "executed_at": rng.moment(datetime(2024, 11, 27), 1440, 8),
        "status": rng.pick(
            "pass", "pass", "warn", "fail", "error", "skipped", "FAIL", None
        ),
        "failures": rng.pick(None, 0, 3, 9),
    }


def _make_catalog_entry(rng: _RandomGenerator, entry_id: int) -> dict:
    return {
        "entry_id": entry_id,
        "listing": rng.pick("catalog", "catalog", "manifest", "manifest", "draft"),
        "data_product": rng.pick("account_model", "property", "invoice", None),
        "full_name": _make_object_name(rng),
        "kind": rng.pick("table", "source", "model", "model", "report", None),
        "size_bytes": rng.pick(None, entry_id),
        "last_read_at": rng.pick(None, datetime(2024, 12, 1)),
        "depends_on": rng.pick(
            None,
            *[[None, *(_make_object_name(rng) for _ in range(rng.randrange(4)))]] * 4,
        ),
    }


def _make_unit(rng: _RandomGenerator) -> str | None:
    return rng.pick(None, "", *(f"U{unit}" for unit in range(7)))


def _make_role_assignment(rng: _RandomGenerator, assignment_id: int) -> dict:
    bounds = (
        None,
        None,
        None,
        date(2024, 6, 30),
        date(2024, 7, 1),
        date(2024, 12, 31),
        date(2025, 1, 1),
    )
    return {
        "assignment_id": assignment_id,
        "user_name": rng.choice(USERS),
        "role": rng.pick(
            "reader", "approver", "approver", "controller", "Approver", None
        ),
        "unit": rng.pick(None, _make_unit(rng), _make_unit(rng)),
        "cost_centre": rng.pick(None, None, None, "000200", " 000100", "Ø8", "nowhere"),
        "approval_limit": rng.choice(AMOUNTS),
        "valid_from": rng.choice(bounds),
        "valid_to": rng.choice(bounds),
    }
