"""Bit tables: right bits, and little data for the driver."""

from __future__ import annotations

import numpy as np
from pyspark.sql.classic.dataframe import DataFrame

from trailwin.llm.bit_tables import bit_table


def test_a_nearly_empty_table_reaches_the_driver_compressed(spark, monkeypatch):
    received = []
    to_arrow = DataFrame.toArrow
    monkeypatch.setattr(DataFrame, "toArrow", lambda self: received.append(to_arrow(self)) or received[-1])
    size = 1 << 25
    bits = np.append(np.arange(0, size, 30_011), size - 1)
    table = bit_table(spark.createDataFrame([(int(b),) for b in bits], "bit long"), size)
    assert np.flatnonzero(np.unpackbits(table, bitorder="little")).tolist() == bits.tolist()
    assert received[0].nbytes < len(table) / 10
