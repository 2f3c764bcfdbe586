"""clickcart: e-commerce clickstream and order analytics on Apache Spark.

The library loads a shop's raw tables (sessions, pageviews, products,
orders, order items, refunds), cleans them, builds a star schema, checks it
with key, relationship and business-rule tests, and answers marketing,
funnel, conversion, refund and customer-value questions.  Every operator is
a function from DataFrames to a DataFrame built from Spark's own
expressions, so Catalyst plans and Tungsten executes the whole job.
"""

__version__ = "0.1.0"
