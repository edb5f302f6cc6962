"""Placing incidents by misspelt addresses; the addresses are made up."""

from __future__ import annotations

from blotter.plans.addresses import locate_unmapped_incidents

SCHEMA = "CRIME_ID string, LOCATION_NAME string, LOCATION_LATITUDE float, LOCATION_LONGITUDE float, loc int, n int"


def test_nearest_known_address(spark):
    known = [("a", "12 ÉLM ST", 1.0, 1.0), ("a", "12  Élm st", 1.0, 1.0), ("a", "12 ELMO ST", 2.0, 2.0), ("b", "13 ELM ST", 3.0, 3.0),
             ("c", "12 OAK AV", 5.0, 1.0), ("d", "12 OAK AV", 4.0, 9.0), ("e", None, 6.0, 6.0)]
    lost = [("1", "12 élm  ST", 0.0, 0.0), ("2", "12 ELM ST", None, 1.0), ("3", "12 ELM AV", float("nan"), 1.0), ("4", " 12 OAKS AV ", 91.0, 1.0),
            ("5", None, 0.0, 0.0), ("6", "", None, None), ("7", "14 ELM ST", None, None), ("4", " 12 OAKS AV ", 91.0, 1.0)]
    found = locate_unmapped_incidents(spark.createDataFrame([(*r, 0, 0) for r in known + lost], SCHEMA)).collect()
    oaks = ("4", "12 OAKS AV", "12 OAK AV", 1, 4.0, 9.0)
    assert sorted(map(tuple, found)) == sorted([
        ("1", "12 ÉLM ST", "12 ÉLM ST", 0, 1.0, 1.0), ("2", "12 ELM ST", "12 ÉLM ST", 1, 1.0, 1.0), ("3", "12 ELM AV", None, None, None, None),
        oaks, oaks, ("5", None, None, None, None, None), ("6", None, None, None, None, None), ("7", "14 ELM ST", None, None, None, None)], key=lambda r: r[:1])
    assert locate_unmapped_incidents(spark.createDataFrame([], SCHEMA)).count() == 0
