"""Learning-log analytics on Spark.

Learners preparing for an exam log their quiz answers and transcription drills (*shakyo*). This
package ingests those events, maintains a star schema, and computes current performance and score
projections for all learners.
"""

__version__ = "0.1.0"
