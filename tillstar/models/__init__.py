"""Models trained on the star schema with Spark MLlib or plain aggregations.

Training jobs save their model to ``model_dir``, which must not already exist, or to scratch
storage by default. The corresponding ``score_*`` function applies a saved model to new rows.
"""
