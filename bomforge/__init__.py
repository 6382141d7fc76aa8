"""Bills of materials from archives of scanned pipe-support drawings, on Spark.

The package turns stored detector, structure-recognition and OCR output into
per-page bills of materials and page outcomes, and prepares reproducible
training splits, all as DataFrame operators:

- ``bomforge.sources``: readers of the archive's listings and stored files.
- ``bomforge.functions``: column functions over cell text and paths.
- ``bomforge.operators``: grid, geometry, parts-list, status and dataset steps.
- ``bomforge.plans``: end-to-end jobs and the writers that store their output.
- ``bomforge.streaming``: the same results kept current as OCR reads arrive.
- ``bomforge.jobs``: one function per job, taking a session and an archive root.
"""
