-- Number and total amount of each tenant's documents, each in its newest version.
WITH newest AS (
    SELECT pk, amount FROM collection_docs QUALIFY row_number() OVER (PARTITION BY _id ORDER BY _version DESC) = 1
)
SELECT pk, count(*) AS n_documents, coalesce(sum(amount), 0)::DECIMAL(22,2) AS total_amount FROM newest GROUP BY pk
