"""Jobs: each reads the tables of a data folder and returns the job's result as
a DataFrame. Functions take `(spark, base)` where `base` is the folder holding
`<table>.parquet` files; jobs that write (staging, warehouse, topic, streams)
write under the session's shared checkpoint folder unless given a target."""
