-- Without id and time_stamp, which differ in every snapshot.
SELECT event, count(*)::INT AS count FROM {{kept_messages}} GROUP BY event
