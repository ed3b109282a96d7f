"""Structured Streaming jobs.

They take the same arguments as the batch jobs, plus a `StreamSchedule`. By default a job processes all available data,
stops, and returns its output table. Rerunning it with the same `out_dir` resumes where it left off.

Messages can arrive arbitrarily late and be redelivered any number of times, so no watermark is safe. The jobs therefore
keep state in their own tables instead of Spark's state store, and merge by message position instead of arrival order.
"""
