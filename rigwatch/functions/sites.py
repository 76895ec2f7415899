"""Which site a machine sits at, from its worker name.

Sites name their machines by habit, and the first matching habit wins:

* a name starting with ``tq`` is at site M;
* else a name of exactly five characters is at site D;
* else a name of six characters, or starting with ``rig``, is at site H;
* any other name (or a null name) has no site.

Prefixes are case-sensitive and lengths count characters, not bytes, so
``rig01`` is a D machine (its length is tested before its prefix) and
``TQ001`` is D too.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# naming habits of the three sites: (site, name prefix), (site, name length)
M_PREFIX = "tq"
D_LENGTH = 5
H_LENGTH = 6
H_PREFIX = "rig"


def site_of(worker: Column | str) -> Column:
    w = F.col(worker) if isinstance(worker, str) else worker
    return (
        F.when(w.startswith(M_PREFIX), F.lit("M"))
        .when(F.length(w) == D_LENGTH, F.lit("D"))
        .when((F.length(w) == H_LENGTH) | w.startswith(H_PREFIX), F.lit("H"))
    )
