"""Models built on the star schema. They are fitted from Spark aggregates, and scoring runs inside the JVM."""
