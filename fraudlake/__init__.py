"""Card-transaction risk analytics on Spark.

The package turns a feed of bus messages (JSON card transactions) into three
layers of tables and the reports built on them:

* Bronze: every message archived as received.
* Silver: validated transactions scored by geographic zone and amount, with the
  number of transactions of the same card in each sliding 300-second window.
* Gold: one fraud summary row per day, upserted so that a refresh can rerun.

Rejected messages become dead-letter records. Every operator is a DataFrame
transformation, so the same code serves batch jobs and Structured Streaming.
"""

__all__ = ["session", "schemas"]
