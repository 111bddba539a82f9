from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from builders import bettors, legs, slips, wagers
from slipwise.operators import legs as L
from slipwise.operators import quality as Q


def test_slip_odds_check_against_brute_force(spark):
    bets = [(1, 1.50, "a"), (2, 2.25, "b"), (3, 3.10, "c"), (4, None, "priceless"), (5, 50.00, "long")]
    tickets = [
        (1, 10, 1, 1, 1, 1.50),  # one leg, equal
        (2, 10, 2, 1, 1, 3.38),  # 1.50 x 2.25 = 3.375 -> 3.38, equal
        (3, 10, 2, 1, 1, 3.37),  # differs
        (4, 10, 2, 1, 1, 4.00),  # a leg without odd: not considered
        (5, 10, 2, 1, 1, None),  # no final odd: not considered
        (6, 10, 2, 1, 1, 1.00),  # no leg: not considered
        (7, 10, 2, 1, 1, 1.00),  # twelve legs of 50.00, beyond 38 digits
        (8, 10, 2, 1, 1, 2.25),  # the same bet twice: 1.50 x 1.50 = 2.25, equal
    ]
    leg_rows = [(1, 1, 1), (2, 2, 1), (3, 2, 2), (4, 3, 1), (5, 3, 2), (6, 4, 1), (7, 4, 4), (8, 5, 1), (8, 5, 1)]
    leg_rows += [(100 + i, 7, 5) for i in range(12)] + [(200, 8, 1), (201, 8, 1), (999, 42, 1)]
    got = {r["idt_ticket"]: (r["leg_product"], r["leg_count"]) for r in L.slip_odds_check(slips(spark, tickets), legs(spark, leg_rows), wagers(spark, bets)).collect()}
    odds = {b: Decimal(str(o)) for b, o, _ in bets if o is not None}
    expected = {}
    for tid, _, _, _, _, final in tickets:
        mine = {lid: bet for lid, t, bet in leg_rows if t == tid}
        if final is None or not mine or any(bet not in odds for bet in mine.values()):
            continue
        product = Decimal(1)
        for bet in mine.values():
            product *= odds[bet]
        product = product.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        if product != Decimal(str(final)).quantize(Decimal("0.01")):
            expected[tid] = (product, len(mine))
    assert got == expected and 3 in got and 7 in got


def test_leg_counts_and_orphans(spark):
    s = slips(spark, [(1, 1, 1, 1, 1, 2.0), (1, 1, 1, 1, 1, 2.0), (2, 1, 2, 1, 1, 2.0), (3, 1, 2, 1, 1, 2.0)])
    lg = legs(spark, [(1, 1, 1), (1, 1, 1), (2, 2, 1), (3, 2, 1), (4, 9, 1), (5, 2, 8)])
    w = wagers(spark, [(1, 1.5, "Final"), (2, 2.0, "Unused")])
    assert {tuple(r) for r in L.leg_count_per_slip(s, lg).collect()} == {(1, 1), (2, 3), (3, 0)}
    assert {tuple(r) for r in L.slip_type_leg_check(s, lg).collect()} == {(3, 2, 0)}
    assert {tuple(r) for r in L.orphan_legs(s, lg, w).collect()} == {(4, 9, 1, "slip"), (5, 2, 8, "bet")}
    assert {tuple(r) for r in L.bet_leg_counts(lg, w).collect()} == {(1, "Final", 4, 3), (2, "Unused", 0, 0)}
    top = [tuple(r) for r in L.top_bets_by_legs(lg, w).collect()]
    assert top == [(1, 1, "Final", 4), (2, 2, "Unused", 0)]


def test_quarantine_reasons(spark):
    b = bettors(spark, [(1, "A", "1")])
    s = slips(spark, [(1, None, 3, None, None, None), (2, 1, 1, 2, 1, 2.0), (3, 1, 1, 4, 7, 2.0)])
    got = sorted(tuple(r) for r in Q.slip_quarantine(b, s).collect())
    assert got == [
        (1, None, "null_client"),
        (1, None, "null_odd"),
        (1, None, "null_stake"),
        (1, None, "unknown_status"),
        (1, None, "unknown_type"),
        (3, 7, "unknown_client"),
        (3, 7, "unknown_status"),
    ]


def test_document_formats(spark):
    docs = ["001.002.003-04", "01234567890", "001.002.003.04", " 001.002.003-04", "", None, "0123456789０", "01234567890\n"]
    b = bettors(spark, [(i, "x", d) for i, d in enumerate(docs)])
    got = [r["doc_format"] for r in Q.document_format_check(b).orderBy("idt_client").collect()]
    assert got == ["formatted", "digits", "other", "other", "missing", "missing", "other", "other"]


def test_duplicates_and_inactive(spark):
    b = bettors(spark, [(1, "A", "1"), (1, "A", "1"), (2, "B", "2"), (3, "C", "3")])
    s = slips(spark, [(1, 1, 1, 1, 1, 2.0), (1, 1, 1, 1, 1, 2.0), (2, 1, 1, 1, 2, 2.0), (3, 1, 1, 1, None, 2.0)])
    assert [tuple(r) for r in Q.duplicate_bettor_ids(b).collect()] == [(1, 2, 1)]
    assert [tuple(r) for r in Q.duplicate_slip_rows(s).collect()] == [(1, 2, 1)]
    assert [r["idt_client"] for r in Q.inactive_bettors(b, s).collect()] == [3]
    assert sorted(r["reason"] for r in Q.orphan_slips(b, s).collect()) == ["null_client"]


def test_unsafe_text_fields(spark):
    # Made-up names holding a pipe and a line break.
    b = bettors(spark, [(1, "Ana|Lima", "1"), (2, "Bia\nX", "2\r"), (3, "Ok", "3"), (4, "No|Slips", "4")])
    s = slips(spark, [(i, 1, 1, 1, i, 2.0) for i in (1, 2, 3)])
    got = sorted(tuple(r) for r in Q.unsafe_text_fields(b, s).collect())
    assert got == [(1, "nam_client", "Ana|Lima"), (2, "nam_client", "Bia\nX"), (2, "num_document", "2\r")]


def test_exact_rounding_of_odds_products_on_random_slips(spark):
    import random

    rng = random.Random(7)
    slips_rows, leg_rows, bets, leg_id = [], [], [], 0
    for bet in range(1, 301):
        bets.append((bet, rng.choice([1.01, 1.5, 2.05, 3.33, 49.99, 50.0]) if bet % 7 else rng.randint(101, 5000) / 100, f"b{bet}"))
    odds = {b: Decimal(str(o)) for b, o, _ in bets}
    for ticket in range(1, 400):
        n = rng.choice([1, 2, 3, 5, 8, 10, 11, 14])
        picks = [rng.randint(1, 300) for _ in range(n)]
        product = Decimal(1)
        for p in picks:
            product *= odds[p]
            leg_id += 1
            leg_rows.append((leg_id, ticket, p))
        rounded = product.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        # Store the exact rounded product on odd tickets, one cent off on even ones.
        final = rounded if ticket % 2 else rounded + Decimal("0.01")
        if final < Decimal("1E10"):
            slips_rows.append((ticket, 1, 2, 1, 1, final))
    got = {r["idt_ticket"]: r["leg_product"] for r in L.slip_odds_check(slips(spark, slips_rows), legs(spark, leg_rows), wagers(spark, bets)).collect()}
    expected = {t: f - Decimal("0.01") for t, _, _, _, _, f in slips_rows if t % 2 == 0}
    assert got == expected
