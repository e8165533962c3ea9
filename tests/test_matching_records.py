"""Customer identities and reconciled sales against brute force. All rows are made up."""

import random
from itertools import permutations

import numpy as np
import pytest

from tests.helpers import feed
from tillroll.operators import cleaning as C
from tillroll.operators import links
from tillroll.operators.customers import customer_identities
from tillroll.operators.reconciliation import COMPARED, cheapest_pairs, feed_reconciliation


def groups(pairs, ids):
    """The smallest id that each id reaches."""
    least = {i: i for i in ids}
    while any(least[a] != least[b] for a, b in pairs):
        for a, b in pairs:
            least[a] = least[b] = min(least[a], least[b])
    return least


@pytest.mark.parametrize("one_task", [200_000, 3])
def test_people_behind_accounts(spark, monkeypatch, one_task):
    monkeypatch.setattr(links, "ONE_TASK_EDGES", one_task)
    rng = random.Random(4)
    rows = []
    for i in range(150):
        email, phone = f"p{rng.randrange(140)}@example.com", f"{rng.randrange(160):03}"
        rows.append({
            "customer_id": rng.choice([None, *range(100)]),
            "email": rng.choice([None, "", " \t", email, f" {email.upper()}\n"]), "phone": rng.choice([None, ".0", phone, f"{phone}.0 "]),
        })
    rows += [{"customer_id": 200 + i, "email": "desk@example.com", "phone": None} for i in range(40)]  # one contact for many
    rows += [{"customer_id": 300, "email": "301", "phone": None}, {"customer_id": 301, "email": None, "phone": "301"}]

    def contacts(row):
        email, phone = (row["email"] or "").strip().lower(), (row["phone"] or "").strip().removesuffix(".0")
        return {("email", email), ("phone", phone)} - {("email", ""), ("phone", "")}

    known = [r for r in rows if r["customer_id"] is not None]
    pairs = [(a["customer_id"], b["customer_id"]) for a in known for b in known if contacts(a) & contacts(b)]
    wanted = groups(pairs, {r["customer_id"] for r in known})
    people = list(wanted.values())
    found = customer_identities(feed(spark, *rows, *rows[:5])).collect()
    assert sorted(map(tuple, found)) == sorted((c, p, people.count(p)) for c, p in wanted.items())
    assert customer_identities(feed(spark, *rows).limit(0)).count() == 0


def test_cheapest_pairs_equal_all_pairings():
    rng = np.random.default_rng(1)
    for _ in range(300):
        have, want = rng.integers(1, 3, rng.integers(1, 4)), rng.integers(1, 3, rng.integers(1, 4))
        cost = rng.integers(0, 5, (len(have), len(want)))
        pairs = cheapest_pairs(cost, list(have), list(want))
        few, many = np.repeat(np.arange(len(have)), have), np.repeat(np.arange(len(want)), want)
        full = cost[few][:, many]
        full = full if len(few) <= len(many) else full.T
        least = min(sum(full[i, j] for i, j in enumerate(p)) for p in permutations(range(full.shape[1]), full.shape[0]))
        assert (pairs >= 0).all() and (pairs.sum(1) <= have).all() and (pairs.sum(0) <= want).all()
        assert (pairs.sum(), (pairs * cost).sum()) == (min(have.sum(), want.sum()), least)


def test_sales_that_both_sources_reported(spark):
    rng = random.Random(2)

    def some(n):
        return [{
            "transaction_id": f"t{rng.randrange(25)}", "city": rng.choice(["Tarsk", "Aarn", None]), "quantity": rng.randint(1, 2),
            "price": rng.choice([2.5, 4.0]), "transaction_date": f"2026-05-0{rng.randint(1, 2)} 1{rng.randint(0, 3)}:00:00",
        } for _ in range(n)]

    sources = {"retail_data1": feed(spark, *some(50), {"transaction_id": None}), "retail_data2": feed(spark, *some(40), {"transaction_id": None})}
    cleaned = C.clean_transactions(C.combine_sources(sources), None).checkpoint()
    sales: dict = {}
    for r in cleaned.where("transaction_id IS NOT NULL").collect():
        values = [r[c].date() if c == "transaction_date" else r[c] for c in COMPARED]
        sales.setdefault(r.transaction_id, {}).setdefault(r.source, []).append((values, r.revenue))
    found = {r.transaction_id: r for r in feed_reconciliation(cleaned).collect()}
    assert set(found) == {t for t, sides in sales.items() if len(sides) == 2}
    for t, r in found.items():
        one, two = (sales[t][s] for s in sources)
        assert (r.rows_1, r.rows_2) == (len(one), len(two))
        assert (r.revenue_1, r.revenue_2) == pytest.approx((sum(x for _, x in one), sum(x for _, x in two)))
        few, many = sorted((one, two), key=len)
        best: dict = {}
        for chosen in permutations(many, len(few)):
            apart = [c for (a, _), (b, _) in zip(few, chosen) for c, x, y in zip(COMPARED, a, b) if x != y]
            best.setdefault(len(apart), []).append(sorted(set(apart)))
        assert r.differences == min(best) and r["columns"] in best[min(best)]
