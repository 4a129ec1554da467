-- Raw records of the catalogue's input topics with input number and arrival time.
SELECT r.topic, r."partition", r."offset", r.key, r.value, r.timestamp, t.source,
       epoch_ms(r.timestamp) AS arrival_ms
FROM topic_records r JOIN input_topics t ON t.topic = r.topic AND t.role = 'input'
