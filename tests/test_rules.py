"""Hand-worked cases for each rule of the three results.

All inputs are small invented reports, built here; line order is arrival
order (seq).
"""

import pytest

from helpers import csv_multiset, lines_of, reports_from_csv
from roadwatch.operators.sections import avg_speed_fines, section_speeds, zone_sessions, zone_traversals

# Made up for the test: a van speeds twice on its way down the road, then stands at
# 31,400 m for five reports and moves on.
VAN = """
1000,van7,97,3,2,1,21,34600
1030,van7,88,3,2,1,20,33300
1060,van7,91,3,3,1,20,32200
1090,van7,0,3,1,1,19,31400
1120,van7,0,3,1,1,19,31400
1150,van7,0,3,1,1,19,31400
1180,van7,0,3,1,1,19,31400
1210,van7,0,3,1,1,19,31400
1240,van7,35,3,1,1,19,30900
"""


def test_van_never_enters_the_zone(spark):
    assert avg_speed_fines(reports_from_csv(spark, VAN)).count() == 0


ZONE = """
0,east,0,0,1,0,52,84000
240,east,0,0,1,0,56,91000
0,west,0,0,1,1,56,91000
240,west,0,0,1,1,52,84000
0,trunc,0,0,1,0,52,84000
258,trunc,0,0,1,0,56,91000
0,edge,0,0,1,0,52,84000
256,edge,0,0,1,0,56,91000
0,part,0,0,1,0,53,86000
60,part,0,0,1,0,56,91000
0,wrong,0,0,1,0,56,91000
240,wrong,0,0,1,0,52,84000
5,zero,0,0,1,0,52,84000
5,zero,0,0,1,0,56,91000
0,wrap,0,0,1,0,52,0
1,wrap,0,0,1,0,56,20000
0,tie,0,0,1,0,52,84000
30,tie,0,0,1,0,52,84000
240,tie,0,0,1,0,56,91000
270,tie,0,0,1,0,56,91000
0,twice,0,0,1,0,52,84000
240,twice,0,0,1,0,56,90900
3600,twice,0,0,1,0,52,84100
3840,twice,0,0,1,0,56,91000
0,touch,0,0,1,0,52,84000
240,touch,0,0,1,0,56,91000
60240,touch,0,0,1,0,56,91001
0,split,0,0,1,0,52,84000
240,split,0,0,1,0,56,91000
60241,split,0,0,1,0,56,91001
0,outer,0,0,1,0,51,83000
30,outer,0,0,1,0,52,84000
270,outer,0,0,1,0,56,91000
300,outer,0,0,1,0,57,92000
240,late,0,0,1,0,56,91000
0,late,0,0,1,0,52,84000
"""


def test_zone_fines(spark):
    got = lines_of(avg_speed_fines(reports_from_csv(spark, ZONE)))
    assert got == csv_multiset(
        """
0,240,east,0,0,65
0,240,west,0,1,65
0,256,edge,0,0,61
240,0,wrong,0,0,65
5,5,zero,0,0,-1
0,1,wrap,0,0,-20798
0,240,tie,0,0,65
0,240,split,0,0,65
30,270,outer,0,0,65
0,240,late,0,0,65
"""
    )


def test_exact_gap_joins_a_session(spark):
    sessions = zone_sessions(reports_from_csv(spark, ZONE)).where("vid in ('touch', 'split')")
    got = {(r.vid, r.session_start, r.session_end, r.n_reports) for r in sessions.collect()}
    assert got == {("touch", 0, 60240, 3), ("split", 0, 240, 2), ("split", 60241, 60241, 1)}


STOPS = """
0,four,0,0,1,0,1,2000
0,three,0,0,1,0,1,2000
30,four,0,0,1,0,1,2000
30,three,0,0,1,0,1,2000
60,four,0,0,1,0,1,2000
60,three,0,0,1,0,1,2000
90,four,0,0,1,0,1,2000
90,three,50,0,1,0,2,3300
0,few,0,0,1,0,1,2000
30,few,0,0,1,0,1,2000
60,few,0,0,1,0,1,2000
0,moved,0,0,1,0,1,2000
30,moved,0,0,1,0,1,2000
60,moved,0,0,1,0,1,2001
90,moved,0,0,1,0,1,2000
0,tail,9,0,1,0,1,1900
30,tail,0,0,1,0,1,2000
60,tail,0,0,1,0,1,2000
90,tail,0,0,1,0,1,2000
9000,order,40,0,1,0,1,2000
0,order,40,0,2,0,1,2000
600,order,40,0,3,0,1,2000
30,order,40,0,1,0,1,2000
0,turn,0,0,1,0,1,2000
30,turn,0,0,1,0,1,2000
60,turn,0,0,1,0,1,2000
90,turn,0,0,1,1,1,2000
"""


# Made up for the test: three passes through the zone, one of them partial and one uphill.
PASSES = """
0,a,10,0,1,0,52,84000
240,a,10,0,1,0,56,91000
100,b,10,0,1,1,56,91000
400,b,10,0,1,1,52,84000
0,c,10,0,1,0,53,86000
60,c,10,0,1,0,54,88000
0,d,10,0,1,0,52,84000
0,e,10,0,1,0,52,84000
0,e,10,0,1,0,56,91000
0,f,99,0,1,0,51,82100
"""


def test_every_session_has_its_speed(spark):
    # 7,000 m in 240 s are 65.24 mph and in 300 s 52.19; 2,000 m in 60 s are 74.56.
    got = lines_of(section_speeds(reports_from_csv(spark, PASSES)))
    assert got == csv_multiset("a,0,0,0,65\nb,0,1,100,52\nc,0,0,0,74\nd,0,0,0,0\ne,0,0,0,2147483647")


def test_traversals_span_the_whole_zone_at_any_speed(spark):
    got = lines_of(zone_traversals(reports_from_csv(spark, PASSES)))
    assert got == csv_multiset("a,0,0,0,240,65\nb,0,1,100,400,52\ne,0,0,0,0,2147483647")
