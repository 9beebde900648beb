SELECT message_id, id, texts[1] AS alcohol, texts[2] AS malic_acid, texts[3] AS ash, texts[4] AS acl,
       texts[5] AS mg, texts[6] AS phenols, texts[7] AS flavanoids, texts[8] AS nonflavanoid_phenols,
       texts[9] AS proanth, texts[10] AS color_int, texts[11] AS hue, texts[12] AS od,
       texts[13] AS proline, time_stamp
FROM decoded_samples
