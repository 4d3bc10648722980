"""Load requests are normalised, or refused with the first reason that applies."""

import pytest

from candela.functions.intervals import INTERVALS
from candela.operators.requests import validate_requests
from fixtures import request, requests


def test_every_interval_and_any_case_of_symbol(spark):
    rows = requests(spark, *[request(i, symbol="novaCoin", interval=label) for i, label in enumerate(INTERVALS)])
    assert {(r["symbol"], r["valid"], r["error"]) for r in validate_requests(rows).collect()} == {("NOVACOIN", True, None)}


@pytest.mark.parametrize("given, error", [
    ({"interval": "7m"}, "invalid_interval"), ({"interval": "1D"}, "invalid_interval"),
    ({"start": "2023-02-29"}, "invalid_date"), ({"end": "03.09.2024"}, "invalid_date"), ({"end": "2024-09-02"}, "reversed_range"),
    ({"batch_size": -5}, "invalid_batch_size"), ({"batch_size": 5000}, "invalid_batch_size"),
])
def test_refusals(spark, given, error):
    row = validate_requests(requests(spark, request(1, **given))).first()
    assert (row["valid"], row["error"]) == (False, error)
