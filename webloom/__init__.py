"""webloom: web traffic, graph community, click-through and shop-listing jobs on Spark DataFrames.

Subpackages:

* ``sources``   -- readers and writers for the raw inputs and job outputs
* ``functions`` -- column expressions (log parsing, referrals, IPv4, URL quoting, token matching)
* ``operators`` -- DataFrame-to-DataFrame building blocks of each workload
* ``plans``     -- whole jobs over a folder of tables, one function per report
* ``streaming`` -- Structured Streaming versions of the traffic reports
"""

__version__ = "0.1.0"
