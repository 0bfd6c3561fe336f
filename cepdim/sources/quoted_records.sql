-- Quoted ';' records of dim_postal: null as an empty field; '' and values holding ';', '"',
-- CR or LF enclosed in quotes with inner quotes doubled; everything else bare.
SELECT CASE WHEN codigo IS NULL THEN '' WHEN codigo = '' OR contains(codigo, ';') OR contains(codigo, '"') OR contains(codigo, chr(13)) OR contains(codigo, chr(10)) THEN '"' || replace(codigo, '"', '""') || '"' ELSE codigo END
  || ';' || CASE WHEN pais IS NULL THEN '' WHEN pais = '' OR contains(pais, ';') OR contains(pais, '"') OR contains(pais, chr(13)) OR contains(pais, chr(10)) THEN '"' || replace(pais, '"', '""') || '"' ELSE pais END
  || ';' || CASE WHEN uf IS NULL THEN '' WHEN uf = '' OR contains(uf, ';') OR contains(uf, '"') OR contains(uf, chr(13)) OR contains(uf, chr(10)) THEN '"' || replace(uf, '"', '""') || '"' ELSE uf END
  || ';' || CASE WHEN CAST(cod_cidade AS VARCHAR) IS NULL THEN '' WHEN CAST(cod_cidade AS VARCHAR) = '' OR contains(CAST(cod_cidade AS VARCHAR), ';') OR contains(CAST(cod_cidade AS VARCHAR), '"') OR contains(CAST(cod_cidade AS VARCHAR), chr(13)) OR contains(CAST(cod_cidade AS VARCHAR), chr(10)) THEN '"' || replace(CAST(cod_cidade AS VARCHAR), '"', '""') || '"' ELSE CAST(cod_cidade AS VARCHAR) END
  || ';' || CASE WHEN cidade IS NULL THEN '' WHEN cidade = '' OR contains(cidade, ';') OR contains(cidade, '"') OR contains(cidade, chr(13)) OR contains(cidade, chr(10)) THEN '"' || replace(cidade, '"', '""') || '"' ELSE cidade END
  || ';' || CASE WHEN bairro IS NULL THEN '' WHEN bairro = '' OR contains(bairro, ';') OR contains(bairro, '"') OR contains(bairro, chr(13)) OR contains(bairro, chr(10)) THEN '"' || replace(bairro, '"', '""') || '"' ELSE bairro END
  || ';' || CASE WHEN rua IS NULL THEN '' WHEN rua = '' OR contains(rua, ';') OR contains(rua, '"') OR contains(rua, chr(13)) OR contains(rua, chr(10)) THEN '"' || replace(rua, '"', '""') || '"' ELSE rua END
  || ';' || CASE WHEN rua_hash IS NULL THEN '' WHEN rua_hash = '' OR contains(rua_hash, ';') OR contains(rua_hash, '"') OR contains(rua_hash, chr(13)) OR contains(rua_hash, chr(10)) THEN '"' || replace(rua_hash, '"', '""') || '"' ELSE rua_hash END AS record
FROM dim_postal
