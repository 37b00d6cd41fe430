"""vitals: Spark jobs for wearable and clinical health data across many people.

``vitals.jobs`` runs each job over a folder of raw tables; ``vitals.operators`` holds the DataFrame
transformations, ``vitals.sources`` the file and table readers, ``vitals.plans`` the multi-step jobs
(store, loads, documents, SQL, refresh) and ``vitals.streaming`` the continuous ingest.
"""
