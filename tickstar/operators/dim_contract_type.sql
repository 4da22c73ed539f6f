-- The three contract types.
SELECT * FROM (VALUES ('F', 'Futures'), ('P', 'Put'), ('C', 'Call')) AS t(ContractType_Key, ContractType)
