"""storelens: store and region performance analytics on Spark.

The library cleans and audits raw daily store sales, loads them into a layered
warehouse (staging, dimensions, calendar, fact, marts), and runs the analyses
that explain why stores and regions perform differently: analysis of variance,
Tukey comparisons, least-squares and log-log regressions, a random-intercept
model and principal components. Every pass over rows is a Spark job; only small
moment matrices ever reach the driver.
"""

__version__ = "0.1.0"
