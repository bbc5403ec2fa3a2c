"""Flight-traffic analytics on Apache Spark.

The package turns landed polls of a live flight feed, plus airport, airline,
registration and country lookups, into traffic answers: busiest airlines,
regional leaders, route lengths, fleet mix, airport flows, feed quality,
track analytics and streaming state. Every analysis is a lazy DataFrame
transformation; nothing is collected to the driver.
"""

__version__ = "0.1.0"
