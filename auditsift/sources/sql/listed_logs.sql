-- The entries of the storage listing that are log files.
SELECT *, array_to_string(string_split(object_key, '/')[5:7], '/') AS dt
FROM log_listing
WHERE regexp_full_match(object_key, 'AWSLogs/\d{12}/CloudTrail/[^/]+/\d{4}/\d\d/\d\d/[^/]+\.json\.gz')
