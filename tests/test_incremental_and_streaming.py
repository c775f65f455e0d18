"""Incremental merge, Gold refresh, streaming, batch views, medallion reruns and exports."""

import math
import random

from qualcube.operators import serving as S
from qualcube.plans import dashboard, gold


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_csv_export_round_trip(spark, small):
    back = dashboard.filtered_csv_export(spark, small)
    assert same_rows(back, S.slice_cube(gold.cube_for(spark, small), S.Selection()))
