"""Models trained on fleet data. Training and scoring both run as Spark jobs."""
