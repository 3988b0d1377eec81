"""Built-in queries. Each takes a SparkSession and a folder of fleet tables and returns a DataFrame.

Queries that wrap a job run it in a new scratch folder and return its output. To persist the
results, call the job in `fleetwarden.plans` or `fleetwarden.streaming` with an output folder. The
`.sql` files next to the queries are independent reference implementations used by the tests.
"""
