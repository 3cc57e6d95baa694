"""The replay of posts and uploads against a plain one that takes them one by one. All posts are made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from hourbook.plans import cycle
from hourbook.sources.schemas import schema_of
from hourbook.sources.tables import Tables

OPEN, CLOSED = "En cours", "Clôturé"
START = dt.datetime(2025, 3, 1, 8)
DAY = dt.date(2025, 2, 3)


def at(minute: int) -> dt.datetime:
    return START + dt.timedelta(minutes=minute)


def made_up_tables() -> dict[str, list[tuple]]:
    return {
        "staff": [(i, f"M{i}", f"Last{i}", "First", "Audit", None, f"p{i}@firm.test") for i in (1, 2, 3)],
        "rates": [(1, 1, Decimal(100), dt.date(2025, 1, 1)), (2, 2, Decimal(50), dt.date(2025, 3, 2))],
        "firm_clients": [(i, f"K{i}", f"Client {i}", None, Decimal(5), None) for i in (1, 2, 3)],
        "client_files": [(i, f"F{i}", f"File {i}", i, None) for i in (1, 2)],
        "engagements": [
            (1, "C2025-01", "Comptabilité", 1, 1, OPEN), (2, "C2025-01", "Comptabilité", 1, 1, OPEN),
            (3, "C2025-02", "Comptabilité", 1, 1, OPEN), (4, "C2025-01", "Comptabilité", 2, 2, None),
            (5, "A2025-12", "Audit", 2, 2, CLOSED), (6, "C2025-03", "Comptabilité", 2, 2, OPEN),
        ],
        "activities": [(1, "N01", "Formation"), (2, "N02", "Congés")],
        "time_entries": [
            (i, 1 + i % 3, DAY, Decimal(i), "Facturables", f"Client {c}", c, e, None, None, "T", at(created))
            for i, (c, e, created) in enumerate([(1, 1, -9), (1, 3, -9), (2, 4, 40), (2, 6, -9), (1, 2, -9), (1, 5, -9)], 1)
        ],
        "mileage": [(1, 1, DAY, Decimal(7), 5)],
        "expenses": [],
    }


def made_up_posts(rng: random.Random, n: int) -> list[tuple[int, dt.datetime, str, dict]]:
    client = lambda: rng.choice(["Client 1", "Client 2", "Client 3", "New A", "New B"])
    month = lambda: rng.choice(["01", "02", "03"])
    engagement = lambda: rng.choice([1, 2, 3, 4, 5, 6, 6, 7777])
    status = lambda: rng.choice([OPEN, OPEN, CLOSED, None])
    makers = {
        "hours_fix": lambda: dict(
            entry_id=rng.randint(1, 7), staff_id=rng.randint(1, 3), entry_type=rng.choice(["Facturables", "Facturable", "Non facturables"]),
            work_date=DAY, hours=Decimal(rng.randint(1, 9)), client_name=client(), engagement_code=f"C2025-{month()}",
            task_code=rng.choice(["N01", "N02", "T"]), comment=rng.choice(["x", None])),
        "rate": lambda: dict(staff_code=f"M{rng.randint(1, 4)}", rate=rng.choice([Decimal(10), Decimal(20), None])),
        "status": lambda: dict(engagement_id=engagement(), seen_status=status(), new_status=status()),
        "duplicate": lambda: dict(engagement_id=engagement(), letter=None, year=None, month=month()),
        "removal": lambda: dict(engagement_id=engagement()),
        "invoice": lambda: dict(engagement_id=engagement(), billed=Decimal(rng.randint(-1, 9) * 100)),
        "new_client": lambda: dict(
            client_code=rng.choice(["KA", "KB"]), client_name=rng.choice(["New A", "New B"]), partner_name=None, distance_km=Decimal(3), siren=None),
        "new_file": lambda: dict(client_name=client(), file_code=f"F{rng.randint(5, 9)}", file_name="File", partner_name=None),
        "new_engagement": lambda: dict(client_name=client(), letter="C", year="2025", month=month()),
        "trip": lambda: dict(
            staff_id=rng.randint(1, 4), trip_date=DAY, engagement_code=f"C2025-{month()}", client_name=rng.choice([client(), None]),
            distance_km=Decimal(1)),
    }
    forms = [*makers, "hours_fix", "hours_fix", "status", "status", "removal", "removal"]
    return [(1000 + i, at(rng.randrange(120)), form, makers[form]()) for i, form in enumerate(rng.choices(forms, k=n))]


def made_up_uploads(rng: random.Random) -> list[tuple]:
    rows, header = [], ["du", "Nom du client", "Mission", "Tâche", "Détail", "du.1", *[f"2025-02-0{d}" for d in range(1, 8)]]
    for number in range(8):
        workbook, when = f"w{rng.randint(1, 3)}", at(rng.randrange(120))
        for row in (3, 4, 45):
            cells = ["K", rng.choice(["Client 1", "Client 2", "New A"]), f"C2025-0{rng.randint(1, 3)}", "N01", None, None, "1.5"]
            rows.append((workbook, "s", 1, when, row, header, [*cells, *rng.choice([[], ["2"], ["abs"] if number == 2 else []])]))
    return rows


def one_by_one(tables, posts, uploads):
    """Apply every event in turn to plain dictionaries."""
    staff = {r[1]: r[0] for r in tables["staff"]}
    rates = {(r[1], r[3]): r[2] for r in tables["rates"]}
    clients = {r[2]: r[0] for r in tables["firm_clients"]}
    client_codes = {r[1] for r in tables["firm_clients"]}
    files = {r[3]: r[0] for r in tables["client_files"]}
    file_codes = {r[1] for r in tables["client_files"]}
    engagements = {r[0]: dict(code=r[1], client=r[4], status=r[5]) for r in tables["engagements"]}
    entries = {
        r[0]: dict(staff=r[1], hours=r[3], kind=r[4], client=r[6], engagement=r[7], activity=r[8], created=r[11], book=None)
        for r in tables["time_entries"]
    }
    activities = {r[1]: r[2] for r in tables["activities"]}
    held = {r[4] for r in tables["mileage"]}
    given = set(engagements)
    lines, batches, totals, accepted, log = [], {}, [], [], Counter()

    def find(client, code):
        return min((i for i, e in engagements.items() if (e["client"], e["code"]) == (client, code)), key=lambda i: (i not in given, i), default=None)

    sheets = {}
    for row in uploads:
        sheets.setdefault((row[3], row[0]), []).append(row)
    events = [(when, -1, "upload", (book, rows)) for (when, book), rows in sheets.items()]
    events += [(when, number, form, body) for number, when, form, body in posts]
    for when, number, form, p in sorted(events, key=lambda e: (e[0], e[1], str(e[3]) if e[1] < 0 else "")):
        if form == "upload":
            book, rows = p
            for key in [k for k, e in entries.items() if e["book"] == book]:
                del entries[key]
            if any(c == "abs" for row in rows for c in row[6]):
                continue
            rows = {row[4]: min((r for r in rows if r[4] == row[4]), key=lambda r: (r[2], r[5], [c or "" for c in r[6]])) for row in rows}
            for row in rows.values():
                for k, cell in enumerate(row[6][6:]):
                    client = clients.get(row[6][1]) if row[4] < 40 else None
                    e = find(client, row[6][2]) if client else None
                    if row[4] > 40 or e:
                        entries[(book, when, row[4], k)] = dict(
                            staff=1, hours=Decimal(cell), kind="up", client=client, engagement=e, activity=None, created=when, book=book)
        elif form == "hours_fix":
            e = entries.get(p["entry_id"])
            if e and e["staff"] == p["staff_id"]:
                e.update(hours=p["hours"], kind=p["entry_type"])
                if p["entry_type"].startswith("Fact"):
                    e["client"] = clients.get(p["client_name"])
                    e["engagement"] = find(e["client"], p["engagement_code"]) if e["client"] else None
                else:
                    e["activity"] = activities.get(p["task_code"])
        elif form == "rate" and p["rate"] is not None and p["staff_code"] in staff:
            key = (staff[p["staff_code"]], when.date())
            log["Ajout_taux_de_facturation"] += rates.get(key) != p["rate"]
            rates[key] = p["rate"]
        elif form == "status" and p["engagement_id"] in engagements and p["engagement_id"] in given:
            e = engagements[p["engagement_id"]]
            if e["status"] == p["seen_status"]:
                log["Modification_cloture_mission"] += 1
                e["status"] = p["new_status"] or e["status"]
                batch = (f"{e['code']}_{when:%Y-%m-%dT%H:%M:%S}_{e['client']}", p["engagement_id"])
                if e["status"] == CLOSED and batch not in batches:
                    batches[batch] = when
                    for key, entry in entries.items():
                        if (entry["engagement"], entry["client"]) == (p["engagement_id"], e["client"]) and entry["created"] <= when:
                            dated = [(day, r) for (person, day), r in rates.items() if person == entry["staff"]]
                            amount = entry["hours"] * max(dated)[1] if dated else 0
                            lines.append((*batch, entry["staff"], entry["hours"], Decimal(amount), entry["book"] is not None))
        elif form in ("new_engagement", "duplicate"):
            if form == "duplicate":
                source = engagements.get(p["engagement_id"]) if p["engagement_id"] in given else None
                made = source and dict(client=source["client"], code=source["code"][:5] + "-" + p["month"], status=source["status"])
            else:
                client = clients.get(p["client_name"])
                made = client in files and dict(client=client, code=f"C2025-{p['month']}", status=OPEN)
            if made and find(made["client"], made["code"]) is None:
                engagements[10_000 + number] = made
                log["Duplication_mission" if form == "duplicate" else "Ajout_nouvelle_mission"] += 1
        elif form == "removal" and p["engagement_id"] in engagements and p["engagement_id"] in given:
            target = p["engagement_id"]
            if target not in held | {e["engagement"] for e in entries.values()} | {x[1] for x in lines}:
                del engagements[target]
                log["Suppression_mission"] += 1
        elif form == "new_client" and p["client_name"] not in clients and p["client_code"] not in client_codes:
            clients[p["client_name"]] = 10_000 + number
            client_codes.add(p["client_code"])
            log["Ajout_nouveau_client"] += 1
        elif form == "new_file" and p["client_name"] in clients and p["file_code"] not in file_codes:
            file_codes.add(p["file_code"])
            files.setdefault(clients[p["client_name"]], number)
            log["Ajout_nouvelle_dossier"] += 1
        elif form == "trip" and p["staff_id"] <= 3:
            client = clients.get(p["client_name"])
            if p["client_name"] is None:
                having = {e["client"] for e in engagements.values() if e["code"] == p["engagement_code"]}
                client = having.pop() if len(having) == 1 else None
            found = find(client, p["engagement_code"]) if client else None
            if found:
                held.add(found)
                accepted.append(number)
        elif form == "invoice" and p["billed"] >= 0:
            open_batches = [(closed, b[0]) for b, closed in batches.items() if b[1] == p["engagement_id"]]
            if open_batches:
                totals.append((number, max(open_batches)[1]))
    names = {i: name for name, i in clients.items()}
    return dict(
        engagements=Counter((names[e["client"]], e["code"], e["status"]) for e in engagements.values()),
        lines=Counter(lines), batches=Counter(batches), totals=sorted(totals), trips=sorted(accepted), log=log,
        entries=Counter((e["staff"], e["hours"], names.get(e["client"]), e["activity"] if not e["book"] else None,
                         engagements.get(e["engagement"], {}).get("code")) for e in entries.values()),
    )


def in_spark(state) -> dict:
    tables = state.tables
    clients = tables["firm_clients"].select("client_id", F.col("client_name").alias("name"))
    engagements = tables["engagements"].join(clients, "client_id").select("name", "engagement_code", "status")
    uploaded = F.col("entry_id") > 6
    entries = (
        tables["time_entries"].join(clients, "client_id", "left")
        .join(tables["engagements"].select("engagement_id", "engagement_code"), "engagement_id", "left")
        .select("staff_id", "hours", "name", F.when(~uploaded, F.col("activity")), "engagement_code")
    )
    count = lambda df: Counter(map(tuple, df.collect()))
    return dict(
        engagements=count(engagements),
        lines=count(state.new["billing_lines"].select("batch_id", "engagement_id", "staff_id", "hours", "amount", "uploaded")),
        batches=count(state.new["billing_batches"].select(F.struct("batch_id", "engagement_id"))),
        totals=sorted(map(tuple, state.new["billing_totals"].select("submission_id", "batch_id").collect())),
        trips=sorted(r[0] - 999 for r in tables["mileage"].where("mileage_id > 1").select("mileage_id").collect()),
        log=Counter(r[0] for r in state.audit_log.select("action").collect()), entries=count(entries),
    )


def write_made_up(spark, folder: str, posts: list[tuple], uploads: list[tuple]) -> Tables:
    for name, rows in made_up_tables().items():
        spark.createDataFrame(rows, schema_of(name)).write.parquet(f"{folder}/{name}.parquet")
    spark.createDataFrame(uploads, schema_of("sheet_rows")).write.parquet(f"{folder}/sheet_rows.parquet")
    schema = schema_of("submissions")
    rows = [
        tuple({"submission_id": n, "form": form, "actor_id": 1, "submitted_at": when, form: body}.get(c) for c in schema.names)
        for n, when, form, body in posts
    ]
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/submissions.parquet")
    return Tables(spark, folder)


@pytest.mark.parametrize("seed", range(2))
def test_replay_equals_one_by_one(spark, scratch_dir, seed):
    rng = random.Random(seed)
    posts, uploads = made_up_posts(rng, 250), made_up_uploads(rng)
    t = write_made_up(spark, scratch_dir, posts, uploads)
    got = in_spark(cycle.replay_submissions(t, sheet_rows=t.sheet_rows))
    want = one_by_one(made_up_tables(), posts, uploads)
    want["batches"] = Counter((batch,) for batch in want["batches"])
    first = min(n for n, *_ in posts)
    want["trips"] = sorted(n - first + 2 - 999 for n in want["trips"])
    for part, rows in want.items():
        assert +got[part] == +rows if isinstance(rows, Counter) else got[part] == rows, part


def test_a_log_in_two_runs_gives_the_lines_of_one(spark, scratch_dir):
    posts = made_up_posts(random.Random(35), 250)
    folder = lambda name: f"{scratch_dir}/{name}"
    t = write_made_up(spark, folder("all"), posts, [])
    write_made_up(spark, folder("first"), [p for p in posts if p[1] < at(60)], [])
    lines = lambda df: Counter(map(tuple, df.select("batch_id", "entry_id", "engagement_id", "staff_id", "hours", "amount").collect()))
    whole = lines(cycle.replay_submissions(t).tables["billing_lines"])
    cycle.write_next_state(spark, folder("first"), folder("state"))
    earlier = lines(Tables(spark, folder("state")).billing_lines)
    later = cycle.bill_new(spark, folder("state"), t.submissions, folder("next"))
    assert later.count() > 0 and earlier + lines(later) == whole
    assert lines(Tables(spark, folder("next")).billing_lines) == whole
    assert cycle.bill_new(spark, folder("next"), t.submissions, folder("again")).isEmpty()
    assert lines(Tables(spark, folder("again")).billing_lines) == whole
