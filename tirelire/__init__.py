"""Street-collection fundraising analytics on Spark.

The package turns the tables of a charity's street-collection campaigns
(collection sessions, volunteers, local units, collection points, app
profiles and the app's requests and messages) into statistics, lookups and
table changes, each expressed as DataFrame operations over every unit at once.

Layout:

* ``sources``   -- declared schemas, readers, message decoding and table stores
* ``functions`` -- column expressions: money, weight, durations, loose ids, tokens
* ``operators`` -- DataFrame-in, DataFrame-out jobs (statistics, lookups, changes)
* ``plans``     -- runnable jobs that read a table folder and call the operators
* ``streaming`` -- Structured Streaming versions of the change jobs
"""

__version__ = "0.1.0"
