"""headwater: Spark jobs for collecting, loading and summarising dated readings of monitored dams.

The package is a set of plain ``DataFrame -> DataFrame`` operators with reading and writing at
the edges:

* ``sources``   - declared table schemas, landing-zone and JDBC readers
* ``functions`` - column expressions (strict dates, JSON value checks, URL paths)
* ``operators`` - history resolution, trailing averages, snapshot flattening and checks,
                  fetch-log derivation, audits
* ``plans``     - multi-step jobs that write tables: collect, load, analyse, year-partitioned store
* ``streaming`` - Structured Streaming versions of the load and refresh jobs
* ``queries``   - named entry points that read the tables from a folder and run one job
"""

from headwater.spec import MEASURES, HORIZONS, Horizon, ReadingSpec, DEFAULT_SPEC

__all__ = ["MEASURES", "HORIZONS", "Horizon", "ReadingSpec", "DEFAULT_SPEC"]
