"""Split raw records from an existing table into valid samples and quarantined records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gpumeter.operators.records import select_accepted, check_required_fields, rejected
from gpumeter.runtime import cached
from gpumeter.sources.tables import WriteResult, Table


def validate_records(
    records: DataFrame, samples: Table, quarantine: Table, batch_id: str
) -> tuple[WriteResult, WriteResult]:
    """Write valid records to ``samples`` as typed rows and quarantine the rest.

    Quarantined records keep their raw values and include the rejection reasons. Rerunning with
    the same ``batch_id`` replaces that batch's rows in both tables.
    """
    with cached(check_required_fields(records)) as checked:
        return samples.append(select_accepted(checked), batch_id), quarantine.append(
            rejected(checked), batch_id
        )
