-- The features in their standard order, numbered from 1.
SELECT unnest(names) AS feature, generate_subscripts(names, 1) AS place
FROM (
    SELECT ['Alcohol', 'Malic.acid', 'Ash', 'Acl', 'Mg', 'Phenols', 'Flavanoids',
            'Nonflavanoid.phenols', 'Proanth', 'Color.int', 'Hue', 'OD', 'Proline'] AS names
)
