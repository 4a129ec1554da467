"""partgather: keyed multi-part reassembly on Spark.

A request for N parts is split into N numbered messages under one key and
scattered over several inputs. The gatherer folds every input into one
aggregate per key (the parts seen, each with its latest arrival time, and
the latest declared total) and reports which keys hold all their parts, as a
table and as a changelog of upserts and deletes.

Subpackages:

* ``functions`` -- column expressions: JSON codecs, key stamping, routing,
  payload rendering.
* ``sources``   -- table and topic readers and writers with fixed schemas.
* ``operators`` -- DataFrame-to-DataFrame building blocks (gather, scans,
  retention, decoding, splitting, sketches, state restore).
* ``plans``     -- named jobs over a data folder, one function per job.
* ``streaming`` -- standing jobs on Structured Streaming with checkpointed
  per-key state.
"""

__version__ = "0.1.0"
