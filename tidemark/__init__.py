"""tidemark: incremental ingestion from a raw landing zone into curated tables on Spark.

Entity folders of Parquet (or CSV/JSON) files are copied to silver tables,
taking only what is new: in batch mode the rows changed after a stored
high-water mark, in stream mode the files not seen before. Schemas come from
declared schema files or are inferred and may grow; loads are safe to retry
and report every entity's outcome.
"""

from tidemark.plans.batch import EntitySpec, load_incremental
from tidemark.plans.config import config_driven_load
from tidemark.session import RECOMMENDED_CONF, configure
from tidemark.streaming.load import stream_load

__all__ = ["RECOMMENDED_CONF", "EntitySpec", "config_driven_load", "configure", "load_incremental", "stream_load"]
