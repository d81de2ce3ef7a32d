"""carepulse: patient-risk analytics as Spark DataFrame jobs.

Raw patient, lab, lifestyle, wearable and prediction-log tables go in; temporal
features, point-in-time training sets, risk scores, explanations, evaluation,
drift and data-quality reports come out.  Every operator is a function from
DataFrames to a DataFrame, so Catalyst plans the whole chain and nothing is
collected on the driver except small model statistics.
"""

from carepulse.session import build_session, output_root

__all__ = ["build_session", "output_root"]
