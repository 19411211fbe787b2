"""Golden tests for the five processed tables, with hand-written inputs and expected rows.

The data is synthetic; each input line exercises one rule.
"""

import random
from datetime import date

import pytest
from pyspark.errors import NumberFormatException

from caseload.plans import processed
from caseload.plans.dimensions import get_week_bounds
from caseload.plans.processed.population import POPULATION_TABLE, age_structure
from caseload.sources.extracts import EXTRACTS
from tests.golden.files import FILES
from tests.support import to_multiset


def read(spark, paths, name):
    return EXTRACTS[name].read(spark, paths[name])


def with_shuffled_file(paths: dict, directory, extract: str, lines: list[str]) -> dict:
    """Write an extract's header and shuffled `lines` to a file and return the updated paths."""
    header = FILES[extract].splitlines()[0]
    (directory / extract).write_text(
        "\n".join([header, *random.Random(0).sample(lines, len(lines))])
    )
    return {**paths, extract: str(directory / extract)}


def test_population_options(spark, paths):
    inputs = [read(spark, paths, name) for name in POPULATION_TABLE.inputs]
    all_bands_df = age_structure(*inputs, keep_all_bands=True)
    assert to_multiset(all_bands_df.select("age_group_15_24")) == to_multiset(
        [(10.5,), (None,)]
    )
    assert age_structure(*inputs, 2018, strict=True).first().age_group_0_14 == 14.4
    with pytest.raises(NumberFormatException, match="CAST_INVALID_INPUT"):
        age_structure(*inputs, strict=True).collect()


def test_week_bounds(spark, paths):
    assert to_multiset(get_week_bounds(read(spark, paths, "dim_date"))) == to_multiset(
        [
            ("2020-W01", "2020-01-01", "2020-01-01"),
            ("2020-W10", "2020-03-02", "2020-03-08"),
            ("2020-W11", "2020-03-09", "2020-03-09"),
        ]
    )
